"""Fixed clocks and cut-offs of the reproducible named jobs.

Daily production runs pass the current time; the named jobs pin these
values so that a rerun over the same tables returns the same rows.
"""

# Clock of the cleaning rules: nothing dated or loaded after it is plausible.
CLEAN_AS_OF = "2026-06-30 00:00:00"
# Load-time cut-off separating the first and second run of incremental jobs.
INCREMENTAL_CUTOFF = "2025-10-01 00:00:00"
# Trading days after this date form the increment profiled after a merge.
INCREMENT_AFTER = "2025-09-30"
# Load time stamped on rows ingested from landed files.
INGEST_LOAD_TIME = "2026-01-10 06:00:00"
# Clock of the freshness grading.
FRESHNESS_AS_OF = "2026-01-10 12:00:00"
# Moment at which the bar history is reconstructed.
HISTORY_AS_OF = "2025-06-30 12:00:00"
# Date range of the current-version count of the regime history.
CURRENT_RANGE = ("2025-11-03", "2025-11-28")
# Latest effective date considered when a threshold version is added.
THRESHOLD_CHANGE_AS_OF = "2025-11-28"
# Look-back of the incremental RSI merge, in calendar days.
RSI_LOOKBACK_DAYS = 30
# Window of the RSI indicators, in rows.
RSI_PERIOD = 14

# Deliveries of one ticker above which its repeats are collapsed before they are shuffled.
OFTEN_SENT = 200_000
