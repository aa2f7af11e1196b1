"""Re-exports of all job entry points.

A job takes ``(spark, source_dir)`` and returns a DataFrame. Jobs that write tables also take a
``target`` folder; without one they use scratch space, which lasts until the application ends.
"""

from tallyhouse.analytics.estimates import (
    approx_heavy_voters,
    approx_spend_quantiles,
    approx_voter_reach,
    audit_sample,
)
from tallyhouse.analytics.fans import shared_voters
from tallyhouse.analytics.income import (
    audience_income_by_mode,
    compare_tariff_plans,
    viewer_statements,
)
from tallyhouse.analytics.standings import (
    county_favourites,
    county_vote_flows,
    jury_versus_audience,
    running_standings,
)
from tallyhouse.analytics.turnout import turnout_cube, turnout_rates, voter_retention
from tallyhouse.documents.changes import export_document_changes
from tallyhouse.documents.defined_views import build_defined_views
from tallyhouse.documents.export import export_vote_documents
from tallyhouse.documents.requests import query_exported_collection
from tallyhouse.documents.restore import restore_star_from_documents
from tallyhouse.documents.scan import scan_documents
from tallyhouse.documents.selectors import (
    find_documents,
    find_fields,
    find_fields_paged,
    select_on_any_field,
)
from tallyhouse.documents.views import build_year_view, view_by_key
from tallyhouse.maintenance.erasure import erase_closed_accounts
from tallyhouse.maintenance.layouts import layout_by_edition, layout_by_viewer
from tallyhouse.maintenance.reload import reload_edition
from tallyhouse.maintenance.staging import evolve_staging_table, price_votes
from tallyhouse.maintenance.viewer_changes import (
    merge_viewer_changes,
    viewer_history,
    votes_by_county_at_vote_time,
)
from tallyhouse.models.age_groups import impute_age_group
from tallyhouse.models.forecast import forecast_daily_votes
from tallyhouse.models.raking import rake_voter_weights
from tallyhouse.models.returning import predict_returning_voters
from tallyhouse.models.rings import voting_rings
from tallyhouse.models.runoff import instant_runoff
from tallyhouse.models.scores import predict_vote_scores
from tallyhouse.models.segments import voter_segments
from tallyhouse.models.strength import participant_strength
from tallyhouse.models.suspicion import flag_suspicious_voters
from tallyhouse.plans.corrections import replay_quarantine
from tallyhouse.plans.dimensions import (
    load_dim_participant,
    load_dim_time,
    load_dim_viewer,
)
from tallyhouse.plans.incremental import incremental_star_load
from tallyhouse.plans.key_maps import extend_key_map, surrogate_keys
from tallyhouse.plans.rebuild import load_fact_vote, rebuild_star
from tallyhouse.plans.reports import (
    home_county_votes,
    income_by_county,
    votes_by_age_and_county,
)
from tallyhouse.plans.strict import rebuild_star_strict
from tallyhouse.plans.summary import build_vote_summary
from tallyhouse.plans.warehouse import run_warehouse
from tallyhouse.quality.checks import (
    check_column_domains,
    check_foreign_keys,
    check_lookups,
    check_primary_key,
    tariff_gaps,
)
from tallyhouse.quality.names import match_names_collated, suggest_participant_names
from tallyhouse.quality.profile import profile_source_columns
from tallyhouse.quality.repair import (
    dedupe_votes,
    quarantine_summary,
    quarantine_votes,
    rebuild_star_repaired,
)
from tallyhouse.streaming.bursts import stream_vote_bursts
from tallyhouse.streaming.documents import refresh_view, stream_view_totals
from tallyhouse.streaming.ingest import stream_vote_ingest
from tallyhouse.streaming.tally import stream_live_tally
from tallyhouse.streaming.traffic import stream_vote_traffic

__all__ = [
    "rebuild_star",
    "rebuild_star_strict",
    "load_dim_participant",
    "load_dim_time",
    "load_dim_viewer",
    "load_fact_vote",
    "votes_by_age_and_county",
    "home_county_votes",
    "income_by_county",
    "build_vote_summary",
    "run_warehouse",
    "incremental_star_load",
    "replay_quarantine",
    "surrogate_keys",
    "extend_key_map",
    "export_vote_documents",
    "export_document_changes",
    "scan_documents",
    "build_year_view",
    "view_by_key",
    "build_defined_views",
    "find_documents",
    "find_fields",
    "find_fields_paged",
    "select_on_any_field",
    "query_exported_collection",
    "restore_star_from_documents",
    "profile_source_columns",
    "check_lookups",
    "check_primary_key",
    "check_foreign_keys",
    "check_column_domains",
    "tariff_gaps",
    "quarantine_votes",
    "dedupe_votes",
    "match_names_collated",
    "suggest_participant_names",
    "quarantine_summary",
    "rebuild_star_repaired",
    "evolve_staging_table",
    "price_votes",
    "layout_by_edition",
    "layout_by_viewer",
    "reload_edition",
    "merge_viewer_changes",
    "viewer_history",
    "erase_closed_accounts",
    "votes_by_county_at_vote_time",
    "audience_income_by_mode",
    "compare_tariff_plans",
    "viewer_statements",
    "turnout_cube",
    "turnout_rates",
    "voter_retention",
    "running_standings",
    "jury_versus_audience",
    "county_favourites",
    "county_vote_flows",
    "shared_voters",
    "approx_voter_reach",
    "approx_spend_quantiles",
    "approx_heavy_voters",
    "audit_sample",
    "refresh_view",
    "stream_view_totals",
    "stream_vote_ingest",
    "stream_live_tally",
    "stream_vote_traffic",
    "stream_vote_bursts",
    "participant_strength",
    "instant_runoff",
    "voting_rings",
    "rake_voter_weights",
    "predict_vote_scores",
    "predict_returning_voters",
    "impute_age_group",
    "voter_segments",
    "forecast_daily_votes",
    "flag_suspicious_voters",
]
