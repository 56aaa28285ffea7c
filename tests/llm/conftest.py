from hypothesis import settings

# Disable deadlines: the first example includes import time, and a busy machine would cause flaky failures.
settings.register_profile("untimed", deadline=None)
settings.load_profile("untimed")
