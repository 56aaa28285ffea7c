"""Serialization of model settings. Each model is a frozen dataclass, stored as JSON alongside its fitted state."""

import json
from dataclasses import asdict

# Daily means of identical readings differ by rounding error. Relative variation below this is treated as constant.
RELATIVE_TOLERANCE = 1e-9


def serialize_settings(model) -> str:
    return json.dumps(asdict(model))


def deserialize_settings(model_class: type, settings_json: str):
    return model_class(**json.loads(settings_json))
