"""Schema of a KPI export: one row per radio cell and day, with 68 fields mapped by position."""

from typing import NamedTuple


class ExportField(NamedTuple):
    column: str
    type: str
    header: str


# The export's fields in file order: column name, data type and standard header name.
# Headers match the source export exactly, including the leading space and typos.
EXPORT_FIELDS = tuple(
    ExportField(*field)
    for field in (
        ("date_text", "string", "Date"),
        ("enodeb_name", "string", "eNodeB Name"),
        ("frequency_band", "double", " Frequency band"),
        ("duplex_mode", "string", "Cell FDD TDD Indication"),
        ("cell_name", "string", "Cell Name"),
        ("dl_earfcn", "double", "Downlink EARFCN"),
        ("dl_bandwidth", "string", "Downlink bandwidth"),
        ("tx_rx_mode", "string", "LTECell Tx and Rx Mode"),
        ("local_cell_id", "double", "LocalCell Id"),
        ("enodeb_function_name", "string", "eNodeB Function Name"),
        ("latitude", "double", "Latitude"),
        ("longitude", "double", "Longitude"),
        ("integrity", "string", "Integrity"),
        (
            "dl_user_thrput_no_last_tti",
            "double",
            "FT_AVE 4G/LTE DL USER THRPUT without Last TTI(ALL) (KBPS)(kbit/s)",
        ),
        ("avg_users", "double", "FT_AVERAGE NB OF USERS (UEs RRC CONNECTED)"),
        ("prb_load_dl", "double", "FT_PHYSICAL RESOURCE BLOCKS LOAD DL(%)"),
        ("prb_load_ul", "double", "FT_PHYSICAL RESOURCE BLOCKS LOAD UL"),
        ("dl_traffic_gb", "double", "FT_4G/LTE DL TRAFFIC VOLUME (GBYTES)"),
        ("total_traffic_gb", "double", "FT_4G/LTE DL&UL TRAFFIC VOLUME (GBYTES)"),
        ("ul_traffic_gb", "double", "FT_4G/LTE UL TRAFFIC VOLUME (GBYTES)"),
        ("congested_cells_rate", "double", "FT_4G/LTE CONGESTED CELLS RATE"),
        ("call_setup_sr", "double", "FT_4G/LTE CALL SETUP SUCCESS RATE"),
        ("avg_cqi", "double", "FT_4G/LTE AVERAGE REPORTED CQI"),
        ("paging_discard_rate", "double", "FT_4G/LTE PAGING DISCARD RATE"),
        ("dl_delay_ms", "double", "FT_4G/LTE RADIO DOWNLINK DELAY(ms)"),
        ("volte_traffic_gb", "double", "FT_4G/LTE VOLTE TRAFFIC VOLUME (GBYTES)"),
        (
            "dl_user_thrput_all",
            "double",
            "FT_AVE 4G/LTE DL USER THRPUT (ALL) (KBPS)(kB/s)",
        ),
        ("dl_thrput_all", "double", "FT_AVE 4G/LTE DL THRPUT (ALL) (KBITS/SEC)"),
        ("avg_ca_users", "double", "FT_AVERAGE NB OF CA UEs RRC CONNECTED(number)"),
        ("avg_queued_dl", "double", "FT_AVERAGE NUMBER OF UE QUEUED DL"),
        ("avg_queued_ul", "double", "FT_AVERAGE NUMBER OF UE QUEUED UL"),
        ("s1_sr", "double", "FT_S1 SUCCESS RATE"),
        ("ul_interference", "double", "FT_UL.Interference"),
        ("avg_erab_per_ue", "double", "Average Nb of e-RAB per UE"),
        ("avg_prb_per_ue", "double", "Average Nb of PRB used per Ue"),
        ("avg_prb_for_srb", "double", "Average Nb of Used PRB for SRB"),
        (
            "avg_scheduled_dl",
            "double",
            "FT_AVERAGE NUMBER OF UE SCHEDULED PER ACTIVE TTI DL (FDD)(number)",
        ),
        (
            "avg_scheduled_ul",
            "double",
            "FT_AVERAGE NUMBER OF UE SCHEDULED PER ACTIVE TTI UL (TDD)",
        ),
        ("csfb_sr", "double", "FT_CS FALLBACK SUCCESS RATE (4G SIDE ONLY)"),
        ("csfb_wcdma_ratio", "double", "FT_CS FALLBACK TO WCDMA RATIO"),
        ("erab_setup_sr", "double", "FT_ERAB SETUP SUCCESS RATE"),
        ("erab_setup_sr_all", "double", "FT_ERAB SETUP SUCCESS RATE (ALL)(%)"),
        ("erab_setup_sr_init", "double", "FT_ERAB SETUP SUCCESS RATE (init)"),
        ("ft_rrc_sr", "double", "FT_RRC SUCCESS RATE"),
        ("erab_setup_fail", "double", "Nb e-RAB Setup Fail"),
        ("ho_fail_geran", "double", "Nb HO fail to GERAN"),
        ("ho_fail_utra", "double", "Nb HO fail to UTRA FDD"),
        ("init_erab_fail", "double", "Nb initial e-RAB Setup Fail"),
        ("init_erab_succ", "double", "Nb initial e-RAB Setup Succ"),
        ("init_erab_sr", "double", "Nb initial e-RAB Sucess rate(%)"),
        ("ho_s1_fail", "double", "Nb of HO over S1 for e-RAB Fail"),
        ("ho_s1_req", "double", "Nb of HO over S1 for e-RAB Req"),
        ("ho_s1_succ", "double", "Nb of HO over S1 for e-RAB Succ"),
        ("ho_x2_fail", "double", "Nb of HO over X2 for e-RAB Fail"),
        ("ho_x2_succ", "double", "Nb of HO over X2 for e-RAB Succ"),
        ("rrc_releases", "double", "Nb of RRC connection release"),
        ("s1_add_erab_fail", "double", "Nb S1 Add e-RAB Setup fail"),
        ("rrc_emergency_sr", "double", "RRC Emergency SR"),
        ("rrc_high_priority_sr", "double", "RRC High Priority SR(%)"),
        ("rrc_moc_sr", "double", "RRC MOC SR(%)"),
        ("rrc_mtc_sr", "double", "RRC MTC SR(%)"),
        ("rrc_sr", "double", "RRC Succ rate(%)"),
        ("csfb_failure_rate", "double", "CSFB failure rate(%)"),
        ("erab_congestion_rate", "double", "E-RAB Resource Congestion Rate(%)"),
        ("rrc_congestion_rate", "double", "RRC Resource Congestion Rate(%)"),
        ("avg_ta", "double", "Average TA"),
        (
            "ul_user_thrput_no_last_tti",
            "double",
            "AVE 4G/LTE UL USER THRPUT without Last TTI (Kbps)",
        ),
        ("governorate", "string", "Governorate"),
    )
)

EXPORT_COLUMNS = tuple(field.column for field in EXPORT_FIELDS)
EXPORT_HEADERS = tuple(field.header for field in EXPORT_FIELDS)
EXPORT_DDL = ", ".join(f"{field.column} {field.type}" for field in EXPORT_FIELDS)
NUMERIC_COLUMNS = tuple(
    field.column for field in EXPORT_FIELDS if field.type == "double"
)

# Metric columns: everything between the cell metadata and the governorate.
KPI_COLUMNS = EXPORT_COLUMNS[
    EXPORT_COLUMNS.index("integrity") + 1 : EXPORT_COLUMNS.index("governorate")
]

# Input features for the anomaly detectors and the drift check.
DETECTOR_FEATURES = (
    "avg_users",
    "prb_load_dl",
    "prb_load_ul",
    "dl_user_thrput_all",
    "call_setup_sr",
    "ul_interference",
)

# Cell names are not unique across sites, so a radio cell is keyed by its site and local cell ID.
RADIO_CELL_KEY = ("enodeb_name", "local_cell_id")
READING_KEY = ("day", *RADIO_CELL_KEY)

# Downlink load, in percent, at or above which a cell counts as overloaded.
OVERLOAD_THRESHOLD = 80.0
