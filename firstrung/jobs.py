"""Registry of all jobs by subject, for the CLI and schedulers."""

from firstrung.plans.audits import landing, raw_tables
from firstrung.plans.dashboard import kpis, tiles
from firstrung.plans.developers import ai_adoption, ai_and_hiring, reach, technologies
from firstrung.plans.employers import comparisons, identity, pull, segments
from firstrung.plans.estimates import sketches
from firstrung.plans.ghosts import evidence, suspects
from firstrung.plans.ingest.blocks import land_download
from firstrung.plans.ingest.companies import ingest_companies
from firstrung.plans.ingest.postings import ingest_postings
from firstrung.plans.ingest.supplements import ingest_supplements
from firstrung.plans.ingest.survey import ingest_survey
from firstrung.plans.market import breakdowns, timeline
from firstrung.plans.predictions import applicants, forecast, from_text
from firstrung.plans.titles import canonical, rule_review
from firstrung.plans.updates.movements import applicant_growth, seniority_relabelling
from firstrung.plans.updates.postings import posting_history, upsert_postings
from firstrung.plans.updates.trends import refresh_trends_incremental
from firstrung.plans.warehouse import build, marts, staging, unified, views
from firstrung.streaming.ghost_alerts import stream_ghost_alerts
from firstrung.streaming.ghost_mart import stream_ghost_mart
from firstrung.streaming.ingest import stream_ingest_postings
from firstrung.streaming.trends import stream_seniority_trends

JOBS_BY_SUBJECT = {
    "Loading": (
        land_download,
        ingest_postings,
        ingest_supplements,
        ingest_survey,
        ingest_companies,
    ),
    "Warehouse": (
        staging.stage_postings,
        staging.stage_job_skills,
        staging.stage_survey,
        unified.jobs_unified,
        unified.jobs_with_skills_and_industries,
        marts.mart_seniority_trends,
        marts.mart_ghost_postings,
        marts.mart_entry_competition,
        build.build_warehouse,
        build.annual_refresh,
        views.stored_views,
    ),
    "Audits": (
        landing.landing_audit,
        landing.rejection_preview,
        landing.survey_header_drift,
        landing.snapshot_diff,
        raw_tables.source_freshness,
        raw_tables.supplement_version_check,
        raw_tables.postings_column_profile,
        raw_tables.repeated_job_ids,
        raw_tables.seniority_label_audit,
    ),
    "Dashboard": (
        tiles.tile_daily_by_seniority,
        tiles.tile_seniority_share,
        tiles.tile_top_ghost_companies,
        tiles.tile_top_entry_competition,
        tiles.trends_date_range,
        kpis.kpi_surge_day,
        kpis.kpi_ghost_rate,
        kpis.kpi_full_ghost_companies,
        kpis.kpi_posting_funnel,
    ),
    "Titles": (
        rule_review.title_rule_verdicts,
        rule_review.title_rule_impact,
        rule_review.title_review_sample,
        canonical.canonical_job_titles,
    ),
    "Market": (
        timeline.monthly_accessible_share,
        timeline.hiring_surges,
        timeline.open_postings_daily,
        timeline.listing_duration_profile,
        breakdowns.entry_competition_by_location,
        breakdowns.market_summary_cube,
        breakdowns.role_family_accessibility,
        breakdowns.skill_demand_by_seniority,
        breakdowns.industry_accessibility,
    ),
    "Ghost postings": (
        evidence.ghost_flagged_postings,
        evidence.ghost_threshold_sweep,
        evidence.repost_chains,
        suspects.ghost_rate_intervals,
        suspects.ghosts_by_employer_kind,
    ),
    "Employers": (
        comparisons.entry_top_employers,
        comparisons.company_scorecard,
        comparisons.applicant_concentration,
        comparisons.competition_by_company_size,
        comparisons.experience_inflation,
        identity.employer_identity_groups,
        segments.employer_segments,
        pull.applicant_pull_effects,
    ),
    "Developers": (
        ai_adoption.survey_ai_adoption,
        ai_adoption.survey_ai_sentiment,
        ai_adoption.survey_reweighted_adoption,
        technologies.survey_technology_trends,
        technologies.framework_supply_demand,
        technologies.survey_common_stacks,
        ai_and_hiring.ai_exposure_by_technology,
        ai_and_hiring.ai_effect_on_entry_hiring,
        reach.developer_job_reach,
    ),
    "Updates": (
        upsert_postings,
        refresh_trends_incremental,
        posting_history,
        applicant_growth,
        seniority_relabelling,
    ),
    "Streams": (
        stream_ingest_postings,
        stream_seniority_trends,
        stream_ghost_alerts,
        stream_ghost_mart,
    ),
    "Estimates": (
        sketches.approx_hiring_employers,
        sketches.approx_applicant_percentiles,
        sketches.approx_frequent_unmatched_titles,
    ),
    "Predictions": (
        from_text.learn_missing_seniority,
        from_text.learn_missed_tech_roles,
        applicants.learn_missing_applicants,
        applicants.learn_ghost_risk,
        forecast.forecast_daily_postings,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs}
