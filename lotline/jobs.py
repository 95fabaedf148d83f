"""Registry of jobs by name, used by the CLI and schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from lotline.plans import (
    assemblies,
    backfill,
    catalog,
    changes,
    districts,
    estimate,
    evidence,
    features,
    histories,
    intake,
    large_files,
    layers,
    ledger_files,
    models,
    neighborhoods,
    outlines,
    overlays,
    owners,
    quality,
    refresh,
    repairs,
    reports,
    scans,
    sensitivity,
    signals,
    updates,
    versions,
    workload,
)
from lotline.streaming import alerts, deliveries, ledger, status

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        refresh.full_refresh,
        refresh.ingest_snapshot,
        estimate.vacancy_estimate,
        estimate.public_estimate,
        estimate.publish_estimate,
        estimate.parcel_documents,
        layers.spatial_export,
        layers.delivered_map_layers,
        overlays.merge_declared_layers,
        overlays.clip_map_overlay,
        outlines.reproject_outlines,
        outlines.outline_validation,
        outlines.outline_measures,
        outlines.parcel_adjacency,
        updates.estimate_upsert,
        updates.assessment_upsert,
        districts.district_replace,
        districts.delivery_parcel_changes,
        districts.status_change_causes,
        versions.store_versions,
        versions.stored_estimate,
        changes.estimate_changes,
        changes.estimate_audit_trail,
        intake.discover_tables,
        catalog.typed_catalog,
        intake.conform_handles,
        intake.import_planar_parcels,
        backfill.estimate_backfill,
        quality.source_validation,
        quality.source_link_rates,
        quality.owner_code_gaps,
        quality.duplicate_conflicts,
        quality.unknown_codes,
        repairs.orphan_key_matches,
        repairs.key_repair_impact,
        scans.landed_file_check,
        scans.archive_members,
        scans.scan_attribute_files,
        scans.scan_shape_files,
        scans.scan_csv_extracts,
        scans.scan_padded_lookups,
        scans.scan_protected_extracts,
        scans.extract_schema_report,
        large_files.refresh_from_large_files,
        large_files.expand_large_archives,
        large_files.scan_large_attribute_files,
        large_files.scan_large_shape_files,
        ledger_files.import_ledger_file,
        ledger_files.seal_service_ledger,
        evidence.parcel_keys,
        evidence.permit_dates,
        evidence.assessor_flags,
        evidence.building_flags,
        evidence.condemnation_status,
        evidence.land_bank_inventory,
        evidence.maintenance_type,
        evidence.recent_surveys,
        evidence.tax_delinquency,
        evidence.recent_permits,
        evidence.service_counts,
        features.parcel_features,
        features.classify_vacancy,
        sensitivity.rule_coverage,
        sensitivity.cutoff_sweep,
        sensitivity.rule_set_comparison,
        sensitivity.source_ablation,
        sensitivity.missing_value_impact,
        signals.source_agreement,
        signals.source_reliability,
        reports.block_vacancy_rollup,
        reports.delinquent_vacant_lots,
        reports.arrears_aging,
        reports.service_cost_by_status,
        reports.approx_arrears_quantiles,
        reports.field_check_sample,
        owners.top_vacant_owners,
        owners.owner_groups,
        histories.demolition_to_rebuild,
        histories.service_episodes,
        histories.survey_spells,
        neighborhoods.vacancy_tiles,
        neighborhoods.nearby_vacancy,
        neighborhoods.vacancy_hotspots,
        assemblies.vacant_land_assemblies,
        assemblies.assembly_outlines,
        assemblies.side_lot_candidates,
        deliveries.stream_landed_files,
        ledger.stream_service_ledger,
        ledger.stream_service_counts,
        ledger.stream_monthly_services,
        alerts.stream_board_up_alerts,
        status.stream_vacancy_status,
        workload.approx_serviced_parcels,
        workload.heavy_service_parcels,
        workload.service_demand_forecast,
        models.survey_vacancy_model,
        models.block_typology,
    )
}
