"""Job registry. Each job takes `(spark, data_dir)` plus options and returns a DataFrame."""

from queixario.models.documents import pdf_content_extraction
from queixario.models.grades import ombudsman_grade_estimate
from queixario.models.themes import macro_category_classifier
from queixario.models.topics import irregularity_topic_grouping
from queixario.models.trend import complaint_trend_forecast
from queixario.pipelines.api_route import (
    api_bronze_load,
    api_gold_build,
    api_silver_build,
    api_to_risk_table,
)
from queixario.pipelines.dashboard import dashboard_refresh, publish_dashboard
from queixario.pipelines.documenting import data_dictionary
from queixario.pipelines.rebuild import full_rebuild
from queixario.pipelines.site_route import site_drop_load
from queixario.pipelines.update import incremental_update
from queixario.plans.bronze.api import (
    bronze_bank_complaints,
    bronze_consortium_complaints,
    bronze_ombudsman,
    consortium_period_discovery,
    offered_period_coverage,
    ombudsman_period_discovery,
    quarter_grid_coverage,
)
from queixario.plans.bronze.audit import (
    site_audit_log,
    site_audit_summary,
    site_file_classification,
    site_file_inventory,
    site_header_drift,
    site_unclassified_files,
)
from queixario.plans.bronze.documents import (
    bronze_documentation,
    document_changes,
    document_described_files,
    document_summaries,
)
from queixario.plans.bronze.site import (
    bronze_bank_irregularities,
    bronze_conglomerate_complaints,
    bronze_consortium_irregularities,
    bronze_irregularity_catalog,
)
from queixario.plans.dashboards.complaints import (
    approx_index_quantiles,
    conglomerate_rollup,
    latest_complaint_ranking,
    top_complaint_institutions,
    top_complaint_rates,
)
from queixario.plans.dashboards.irregularities import (
    approx_irregularity_reach,
    irregularity_evolution_wide,
    irregularity_macro_categories,
    latest_irregularity_ranking,
    top_irregularity_institutions,
)
from queixario.plans.dashboards.ombudsman import (
    latest_ombudsman_ranking,
    ombudsman_coverage,
    risk_distribution,
    top_critical_institutions,
    top_ombudsman_institutions,
)
from queixario.plans.gold.complaints import (
    gold_complaint_annual_summary,
    gold_complaint_ranking,
    gold_consortium_annual_summary,
    gold_consortium_ranking,
    gold_sector_comparison,
)
from queixario.plans.gold.irregularities import (
    gold_bank_irregularity_annual_summary,
    gold_bank_irregularity_ranking,
    gold_consortium_irregularity_annual_summary,
    gold_consortium_irregularity_ranking,
    gold_irregularity_evolution,
    gold_top_irregularities,
)
from queixario.plans.gold.ombudsman import (
    gold_ombudsman_annual_summary,
    gold_ombudsman_ranking,
)
from queixario.plans.gold.risk import gold_complaint_risk
from queixario.plans.history.changes import (
    complaint_rank_movement,
    complaint_restatements,
)
from queixario.plans.history.editions import irregularity_catalog_changes
from queixario.plans.history.growth import complaint_growth_breakdown
from queixario.plans.history.identity import institution_identity
from queixario.plans.incremental.complaints import (
    append_complementary_complaints,
    append_complementary_consortium_complaints,
    refresh_complaint_ranking,
    upsert_silver_complaints,
)
from queixario.plans.quality.consistency import (
    irregularity_total_check,
    ombudsman_name_matching,
    uncatalogued_irregularities,
)
from queixario.plans.quality.loads import (
    cast_reject_report,
    complaint_null_profile,
    complaint_period_check,
    dedup_report,
    raw_top_irregularities,
)
from queixario.plans.quality.overview import silver_overview, source_coverage
from queixario.plans.quality.reconcile import (
    reconcile_bank_complaints,
    reconcile_consortium_complaints,
    site_api_value_differences,
)
from queixario.plans.silver.jobs import (
    silver_bank_complaints,
    silver_bank_irregularities,
    silver_conglomerate_complaints,
    silver_consortium_complaints,
    silver_consortium_irregularities,
    silver_irregularity_catalog,
    silver_ombudsman,
)
from queixario.plans.star.facts import (
    star_dim_institution,
    star_fact_irregularities,
    star_fact_service,
)
from queixario.streaming.complaints import (
    stream_risk_watchlist,
    stream_silver_complaints,
)
from queixario.streaming.fetch_health import stream_fetch_health
from queixario.streaming.irregularities import stream_top_irregularities
from queixario.streaming.site import stream_site_ingest

JOB_GROUPS = {
    "Pipelines": (
        api_bronze_load,
        api_silver_build,
        api_gold_build,
        api_to_risk_table,
        full_rebuild,
        site_drop_load,
        incremental_update,
        publish_dashboard,
        dashboard_refresh,
        data_dictionary,
    ),
    "Raw layer": (
        consortium_period_discovery,
        ombudsman_period_discovery,
        quarter_grid_coverage,
        offered_period_coverage,
        bronze_bank_complaints,
        bronze_ombudsman,
        bronze_consortium_complaints,
        site_file_inventory,
        site_file_classification,
        site_unclassified_files,
        site_header_drift,
        site_audit_log,
        site_audit_summary,
        bronze_documentation,
        document_summaries,
        document_changes,
        document_described_files,
        bronze_bank_irregularities,
        bronze_consortium_irregularities,
        bronze_irregularity_catalog,
        bronze_conglomerate_complaints,
    ),
    "Clean layer": (
        silver_bank_complaints,
        silver_ombudsman,
        silver_consortium_complaints,
        silver_bank_irregularities,
        silver_consortium_irregularities,
        silver_conglomerate_complaints,
        silver_irregularity_catalog,
    ),
    "Analytical layer": (
        gold_complaint_ranking,
        gold_complaint_annual_summary,
        gold_consortium_ranking,
        gold_consortium_annual_summary,
        gold_sector_comparison,
        gold_bank_irregularity_ranking,
        gold_consortium_irregularity_ranking,
        gold_bank_irregularity_annual_summary,
        gold_consortium_irregularity_annual_summary,
        gold_top_irregularities,
        gold_irregularity_evolution,
        gold_ombudsman_ranking,
        gold_ombudsman_annual_summary,
        gold_complaint_risk,
    ),
    "Dashboards": (
        latest_complaint_ranking,
        top_complaint_institutions,
        top_complaint_rates,
        approx_index_quantiles,
        conglomerate_rollup,
        top_irregularity_institutions,
        latest_irregularity_ranking,
        irregularity_macro_categories,
        irregularity_evolution_wide,
        approx_irregularity_reach,
        latest_ombudsman_ranking,
        top_ombudsman_institutions,
        ombudsman_coverage,
        risk_distribution,
        top_critical_institutions,
    ),
    "Data quality": (
        uncatalogued_irregularities,
        irregularity_total_check,
        ombudsman_name_matching,
        cast_reject_report,
        dedup_report,
        complaint_null_profile,
        complaint_period_check,
        raw_top_irregularities,
        silver_overview,
        source_coverage,
        reconcile_bank_complaints,
        reconcile_consortium_complaints,
        site_api_value_differences,
    ),
    "Star schema": (
        star_dim_institution,
        star_fact_service,
        star_fact_irregularities,
    ),
    "History": (
        complaint_restatements,
        complaint_rank_movement,
        complaint_growth_breakdown,
        irregularity_catalog_changes,
        institution_identity,
    ),
    "Incremental updates": (
        append_complementary_complaints,
        append_complementary_consortium_complaints,
        upsert_silver_complaints,
        refresh_complaint_ranking,
    ),
    "Streams": (
        stream_silver_complaints,
        stream_risk_watchlist,
        stream_fetch_health,
        stream_top_irregularities,
        stream_site_ingest,
    ),
    "Models": (
        pdf_content_extraction,
        ombudsman_grade_estimate,
        macro_category_classifier,
        irregularity_topic_grouping,
        complaint_trend_forecast,
    ),
}

JOBS = {job.__name__: job for group in JOB_GROUPS.values() for job in group}
