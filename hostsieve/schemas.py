"""Explicit input schemas. Inference is avoided so that list names like `0042` stay strings."""

REGISTRY = (
    "pos BIGINT, list_name STRING, full_name STRING, url STRING, description STRING, "
    "license STRING, license_url STRING"
)
PRESETS = "preset_id BIGINT, preset STRING, description STRING, lists ARRAY<STRING>"
CONFIG_FILES = (
    "file_id BIGINT, site STRING, kind STRING, committed_at TIMESTAMP, content STRING"
)
FETCHES = "list_name STRING, http_status INT"
LINES = "list_name STRING, line_no BIGINT, line STRING"
REVIEWED_VERSIONS = (
    "list_name STRING, run_id BIGINT, run_ts TIMESTAMP, http_status INT, body STRING"
)
FEED_VERSIONS = f"{REVIEWED_VERSIONS}, received_at TIMESTAMP"
TAMPER_REPORTS = (
    "report_id BIGINT, list_name STRING, domain STRING, reported_at TIMESTAMP"
)
RUN_LOG = "list_name STRING, run_id BIGINT, run_ts TIMESTAMP, verdict STRING"
ALERT_ISSUES = (
    "issue_id BIGINT, title STRING, body STRING, state STRING, opened_at TIMESTAMP, "
    "closed_at TIMESTAMP"
)
REQUESTS = "request_id BIGINT, requested_at TIMESTAMP, client_id BIGINT, method STRING, url STRING"
TRAFFIC = "conn_id BIGINT, seen_at TIMESTAMP, client_id BIGINT, process STRING, remote_host STRING"
HTTP_RESPONSES = "url STRING, http_status INT, location STRING, body STRING, header_ms BIGINT, body_ms BIGINT"
ALLOWLIST = "allow_id BIGINT, client_id BIGINT, domain STRING, added_at TIMESTAMP"
