"""Registry of reports by name. Each report is a function that takes a SparkSession and a landing folder."""

from ratewright.analytics import (
    development,
    in_force,
    large_losses,
    loss_ratios,
    mix,
    policy_history,
)
from ratewright.audits import (
    parity,
    premium,
    profiling,
    quarantine,
    reconciliation,
    terms,
)
from ratewright.incremental import claim_totals, exhibit_updates, policy_versions
from ratewright.jobs import build, exhibits, landing, refresh, sampling
from ratewright.plans import attachment, models, variants
from ratewright.pricing import rate_change, regions, relativities, scores, uncertainty
from ratewright.sources import tables
from ratewright.streaming import alerts, claims, exposure

REPORTS = {
    report.__name__: report
    for report in (
        models.exhibit1,
        models.exhibit2,
        tables.scan_policy,
        tables.scan_claims,
        models.vehicle_base,
        models.full_term_premium,
        models.bi_limit,
        models.onlevel_long,
        models.onlevel_premium,
        models.policy_premium,
        models.limit_recodes,
        models.policy_attributes,
        models.policy_windows,
        models.claims_base,
        models.claim_features,
        models.claim_attach,
        models.accqtr_claims,
        models.quarter_slices,
        models.exposure_by_quarter,
        models.accqtr_premium,
        models.accqtr_combined,
        models.pivot_wide,
        variants.exhibit_paid_rerun,
        variants.exhibit_added_coverage,
        variants.exhibit_by_vehicle_class,
        variants.exhibit1_with_claims,
        variants.claim_features_true_close,
        variants.exhibit2_corrected,
        attachment.claim_attach_once,
        attachment.vehicles_in_force_at_loss,
        landing.land_tables,
        landing.land_prefilter,
        build.build_models,
        exhibits.exhibit_checks,
        exhibits.check_not_null,
        exhibits.check_unique,
        exhibits.write_read_back,
        refresh.monthly_refresh,
        sampling.consistent_policy_sample,
        profiling.source_profile,
        profiling.source_key_checks,
        profiling.unmapped_codes,
        quarantine.vehicle_quarantine,
        quarantine.claims_quarantine,
        reconciliation.unattached_claims,
        reconciliation.loss_reconciliation,
        reconciliation.exposure_reconciliation,
        premium.premium_reconciliation,
        premium.onlevel_gap_estimate,
        terms.overlapping_terms,
        terms.attribute_conflicts,
        parity.exhibit_version_diff,
        loss_ratios.loss_ratio_by_quarter,
        loss_ratios.one_way_relativities,
        loss_ratios.loss_ratio_cube,
        loss_ratios.rolling_year_trend,
        loss_ratios.agency_scorecard,
        loss_ratios.territory_credibility,
        mix.frequency_mix_shift,
        large_losses.largest_claims,
        large_losses.loss_layers,
        large_losses.catastrophe_days,
        large_losses.catastrophe_load,
        large_losses.approx_severity_quantiles,
        development.rate_indication,
        development.loss_triangle,
        development.chain_ladder_ultimates,
        development.cape_cod_ultimates,
        development.open_reserves_by_quarter,
        in_force.daily_in_force,
        in_force.monthly_premium_roll_forward,
        in_force.approx_policy_counts,
        policy_history.term_renewals,
        policy_history.coverage_spells,
        policy_history.prior_claims_at_term_start,
        claim_totals.claims_incremental_upsert,
        exhibit_updates.exhibit1_incremental_merge,
        exhibit_updates.quarter_restatement,
        policy_versions.policy_history_merge,
        claims.stream_claims_landing,
        claims.stream_claim_features,
        claims.stream_claim_attach,
        claims.stream_weekly_bookings,
        exposure.stream_earned_exposure,
        alerts.stream_large_loss_alerts,
        relativities.minimum_bias_relativities,
        relativities.frequency_model,
        relativities.severity_model,
        scores.loss_cost_scores,
        scores.renewal_scores,
        regions.zip_risk_regions,
        rate_change.capped_rate_change,
        uncertainty.loss_ratio_intervals,
    )
}
