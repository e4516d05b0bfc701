"""Job registry, keyed by name. Each job takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from streetbook.plans.addresses import (
    abbreviations,
    address_book,
    by_code,
    by_street,
    lines,
    requests,
    suggestions,
)
from streetbook.plans.changes import differences, feed, history
from streetbook.plans.coverage import areas, estimates, sectors, summaries
from streetbook.plans.learning import matching, street_types
from streetbook.plans.postal import (
    cleaning,
    code_lookup,
    completion,
    conversions,
    table,
)
from streetbook.plans.quality import (
    codes,
    duplicates,
    keys,
    overlaps,
    profile,
    reconcile,
    sample,
)
from streetbook.plans.releases import downloads, drift, ingest, raw_files
from streetbook.streaming import monitors, releases, upserts

JOBS = {
    job.__name__: job
    for job in (
        ingest.ingest_releases,
        ingest.ingest_extracted_releases,
        ingest.validate_releases,
        downloads.publish_latest_releases,
        downloads.detect_unchanged_releases,
        downloads.unpack_release_archives,
        raw_files.release_file_manifest,
        raw_files.load_street_files,
        raw_files.load_locality_files,
        raw_files.load_neighbourhood_files,
        raw_files.quarantine_overlong_records,
        raw_files.audit_release_files,
        drift.compare_feed_releases,
        table.build_postal_table,
        table.build_postal_table_keep_repeats,
        table.export_postal_csv,
        cleaning.clean_streets,
        cleaning.clean_localities,
        cleaning.clean_neighbourhoods,
        conversions.fill_missing_values,
        conversions.infinity_to_null,
        conversions.stringify_columns,
        conversions.union_street_sources,
        code_lookup.publish_code_lookup,
        completion.complete_postal_table,
        differences.diff_street_releases,
        differences.refresh_postal_table,
        feed.merge_street_changes,
        history.street_history,
        history.addresses_as_of,
        history.postal_code_redirects,
        codes.invalid_code_report,
        codes.shared_postal_codes,
        keys.orphan_street_keys,
        keys.conflicting_dimension_keys,
        keys.street_reference_mismatches,
        keys.unused_dimension_keys,
        profile.profile_raw_columns,
        reconcile.reconcile_row_counts,
        duplicates.duplicate_street_clusters,
        sample.sample_streets_for_audit,
        overlaps.overlapping_stretches,
        summaries.postal_coverage_rollup,
        summaries.locality_code_ranges,
        summaries.top_street_names,
        areas.resolve_parent_municipality,
        areas.neighbourhood_components,
        sectors.publish_sector_crosswalk,
        estimates.approx_distinct_coverage,
        estimates.approx_neighbourhood_sizes,
        by_street.street_number_ranges,
        by_street.find_postal_codes,
        by_street.fuzzy_match_streets,
        requests.normalize_addresses,
        requests.frequent_requested_codes,
        by_code.enrich_addresses,
        by_code.verify_addresses,
        by_code.nearest_postal_code,
        abbreviations.mine_abbreviations,
        lines.parse_address_lines,
        address_book.cleanse_address_book,
        suggestions.publish_street_suggestions,
        street_types.predict_street_type,
        matching.learn_address_matching,
        releases.stream_release_ingest,
        upserts.stream_postal_upserts,
        monitors.stream_change_counts,
        monitors.stream_unknown_code_counts,
    )
}
