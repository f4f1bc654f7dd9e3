"""Index of the plain-SQL statements that state what several reports compute.

Each statement lives beside its report's code; this maps report names to them.
"""

from stagehand.plans.registry_reports import (
    REGISTERED_AFTER_2020_SQL,
    UPDATED_ROWS_SQL,
    REGISTRY_STATUS_SUMMARY_SQL,
    REGISTRATIONS_BY_YEAR_SQL,
    DATASET_DISTRIBUTION_SQL,
    EMAIL_DOMAIN_COUNTS_SQL,
)
from stagehand.plans.stage_reports import (
    STAGE_LISTING_SQL,
    UPLOAD_VOLUME_BY_DAY_SQL,
    FILE_VERSION_HISTORY_SQL,
    LATE_UPLOADS_SQL,
)
from stagehand.plans.task_reports import (
    TASK_RUN_SUMMARY_SQL,
    TASK_HISTORY_SQL,
)
from stagehand.plans.raw_reports import (
    RAW_DUPLICATE_ROWS_SQL,
    LOAD_FRESHNESS_SQL,
)
from stagehand.plans.change_reports import (
    CHANGE_COUNTS_BY_VERSION_SQL,
    REPLAYED_VERSIONS_SQL,
    CHANGE_FEED_POST_IMAGES_SQL,
)
from stagehand.plans.console_reports import (
    SCHEMA_TEXT_SQL,
)

BY_QUERY = {
    "registered_after_2020": REGISTERED_AFTER_2020_SQL,
    "updated_rows": UPDATED_ROWS_SQL,
    "registry_status_summary": REGISTRY_STATUS_SUMMARY_SQL,
    "registrations_by_year": REGISTRATIONS_BY_YEAR_SQL,
    "dataset_distribution": DATASET_DISTRIBUTION_SQL,
    "email_domain_counts": EMAIL_DOMAIN_COUNTS_SQL,
    "stage_listing": STAGE_LISTING_SQL,
    "upload_volume_by_day": UPLOAD_VOLUME_BY_DAY_SQL,
    "file_version_history": FILE_VERSION_HISTORY_SQL,
    "late_uploads": LATE_UPLOADS_SQL,
    "task_run_summary": TASK_RUN_SUMMARY_SQL,
    "task_history": TASK_HISTORY_SQL,
    "raw_duplicate_rows": RAW_DUPLICATE_ROWS_SQL,
    "load_freshness": LOAD_FRESHNESS_SQL,
    "change_counts_by_version": CHANGE_COUNTS_BY_VERSION_SQL,
    "replayed_versions": REPLAYED_VERSIONS_SQL,
    "change_feed_post_images": CHANGE_FEED_POST_IMAGES_SQL,
    "schema_text": SCHEMA_TEXT_SQL,
}
