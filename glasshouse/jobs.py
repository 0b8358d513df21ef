"""Registry of the jobs exposed by the CLI."""

from glasshouse.models.bricks import brick_suggestions
from glasshouse.models.deliveries import delivery_anomaly_scores
from glasshouse.models.linkage import company_record_linkage
from glasshouse.models.prices import subscription_price_model
from glasshouse.plans.back_office import back_office_run
from glasshouse.plans.catalog.classification import (
    brick_rule_candidates,
    brick_rule_coverage,
    catalog_classify_products,
    catalog_hierarchy_rollup,
)
from glasshouse.plans.catalog.exports import (
    catalog_code_list_export,
    color_code_list,
    hierarchy_code_lists,
    snapshot_code_list_export,
)
from glasshouse.plans.catalog.loading import (
    catalog_header_map,
    catalog_lookup_load,
    catalog_workbook_load,
)
from glasshouse.plans.catalog.per_drive import catalog_workbook_classification
from glasshouse.plans.catalog.quality import (
    brick_lookup_gaps,
    catalog_reference_check,
    genus_spelling_suggestions,
)
from glasshouse.plans.catalog.taxonomy import plant_taxonomy, product_name_keys
from glasshouse.plans.catalog.updates import (
    product_api_upsert,
    product_reclassification,
)
from glasshouse.plans.certificates.extraction import (
    certificate_extract,
    certificate_page_audit,
)
from glasshouse.plans.certificates.register import (
    certificate_activity_counts,
    certificate_company_match,
    certificate_register,
)
from glasshouse.plans.code_lists.service import (
    api_code_list_import,
    api_fetch_completeness,
)
from glasshouse.plans.code_lists.snapshots import (
    code_list_snapshot_diff,
    code_list_snapshot_load,
)
from glasshouse.plans.drives.files import (
    drive_tabular_files,
    text_file_decode,
    workbook_cells,
)
from glasshouse.plans.findings import findings_summary
from glasshouse.plans.mail.gln_feed import (
    gln_feed_backfill,
    gln_feed_clean,
    gln_feed_findings,
    gln_feed_reconcile,
    gln_feed_report,
    gln_file_cells,
    gln_identifier_repair,
)
from glasshouse.plans.mail.import_files import mailbox_import_files
from glasshouse.plans.mail.inbox import mail_attachments, mail_triage
from glasshouse.plans.mail.mutations import (
    mutation_file_cells,
    mutation_layout_drift,
    mutation_master_merge,
    mutation_merge,
)
from glasshouse.plans.registry.cleaning import (
    company_duplicate_registrations,
    company_raw_findings,
    company_registry_clean,
    location_registry_split,
    registry_field_findings,
)
from glasshouse.plans.registry.customers import subscription_registry_check
from glasshouse.plans.registry.daily import (
    registry_daily_delivery,
    registry_error_report,
    registry_workbook_delivery,
)
from glasshouse.plans.registry.files import registry_latest_files, registry_resend_diff
from glasshouse.plans.registry.identity import (
    company_identity_clusters,
    company_name_near_duplicates,
)
from glasshouse.plans.registry.master import (
    registry_active_by_month,
    registry_history,
    registry_master_upsert,
)
from glasshouse.plans.registry.ownership import (
    organisation_footprint,
    organisation_roots,
    registry_orphan_locations,
)
from glasshouse.plans.registry.quality import (
    gln_check_digits,
    registry_column_profile,
    registry_distinct_approx,
    registry_quality_scorecard,
)
from glasshouse.plans.revenue.prices import (
    price_histogram,
    price_quantiles_approx,
    service_price_boxplot,
    service_price_lists,
)
from glasshouse.plans.revenue.report import revenue_report
from glasshouse.plans.revenue.totals import (
    revenue_cube,
    revenue_monthly_growth,
    subscription_double_exports,
)
from glasshouse.plans.timesheets.hours import (
    duration_hours,
    hours_per_person,
    hours_per_task,
    timesheet_double_bookings,
)
from glasshouse.plans.timesheets.report import timesheet_report
from glasshouse.plans.timesheets.sickness import sickness_monthly_trend, sickness_spells
from glasshouse.plans.timesheets.workbooks import (
    timesheet_workbook_report,
    timesheet_workbook_rows,
)
from glasshouse.streaming.catalog import stream_product_classification
from glasshouse.streaming.certificates import stream_certificate_watch
from glasshouse.streaming.mail import stream_gln_feed
from glasshouse.streaming.registry import (
    stream_delivery_pairing,
    stream_registry_deliveries,
    stream_registry_master,
)
from glasshouse.streaming.reports import stream_revenue_totals, stream_weekly_hours

JOBS = (
    back_office_run,
    catalog_classify_products,
    brick_rule_candidates,
    brick_rule_coverage,
    catalog_hierarchy_rollup,
    hierarchy_code_lists,
    color_code_list,
    catalog_code_list_export,
    catalog_header_map,
    catalog_workbook_load,
    catalog_lookup_load,
    catalog_workbook_classification,
    catalog_reference_check,
    genus_spelling_suggestions,
    brick_lookup_gaps,
    plant_taxonomy,
    product_name_keys,
    product_api_upsert,
    product_reclassification,
    certificate_extract,
    certificate_page_audit,
    certificate_register,
    certificate_activity_counts,
    certificate_company_match,
    api_code_list_import,
    api_fetch_completeness,
    code_list_snapshot_load,
    code_list_snapshot_diff,
    snapshot_code_list_export,
    text_file_decode,
    workbook_cells,
    drive_tabular_files,
    findings_summary,
    gln_feed_clean,
    gln_feed_findings,
    gln_feed_report,
    gln_file_cells,
    gln_identifier_repair,
    gln_feed_backfill,
    gln_feed_reconcile,
    mail_triage,
    mail_attachments,
    mailbox_import_files,
    mutation_merge,
    mutation_file_cells,
    mutation_layout_drift,
    mutation_master_merge,
    company_registry_clean,
    location_registry_split,
    registry_field_findings,
    company_raw_findings,
    company_duplicate_registrations,
    subscription_registry_check,
    registry_daily_delivery,
    registry_error_report,
    registry_workbook_delivery,
    registry_latest_files,
    registry_resend_diff,
    company_identity_clusters,
    company_name_near_duplicates,
    registry_master_upsert,
    registry_history,
    registry_active_by_month,
    organisation_roots,
    registry_orphan_locations,
    organisation_footprint,
    gln_check_digits,
    registry_quality_scorecard,
    registry_column_profile,
    registry_distinct_approx,
    price_histogram,
    service_price_lists,
    service_price_boxplot,
    price_quantiles_approx,
    revenue_report,
    revenue_cube,
    revenue_monthly_growth,
    subscription_double_exports,
    duration_hours,
    hours_per_task,
    hours_per_person,
    timesheet_double_bookings,
    timesheet_report,
    sickness_spells,
    sickness_monthly_trend,
    timesheet_workbook_rows,
    timesheet_workbook_report,
    stream_product_classification,
    stream_certificate_watch,
    stream_gln_feed,
    stream_registry_deliveries,
    stream_registry_master,
    stream_delivery_pairing,
    stream_weekly_hours,
    stream_revenue_totals,
    brick_suggestions,
    delivery_anomaly_scores,
    company_record_linkage,
    subscription_price_model,
)
