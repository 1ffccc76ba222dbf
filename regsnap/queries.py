"""Catalog of the jobs that run straight from a folder of raw tables.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; see
``python -m regsnap --help`` to run one from the command line.
"""

from __future__ import annotations

from regsnap.plans import audit_jobs, ingest_jobs, report_jobs, search_jobs

QUERIES = {
    "audit_leading_space": audit_jobs.audit_leading_space,
    "audit_quotes": audit_jobs.audit_quotes,
    "audit_merged_fields": audit_jobs.audit_merged_fields,
    "audit_shifted_columns": audit_jobs.audit_shifted_columns,
    "split_merged_fields": audit_jobs.split_merged_fields,
    "audit_amounts": audit_jobs.audit_amounts,
    "audit_file_months": audit_jobs.audit_file_months,
    "key_format_audit": audit_jobs.key_format_audit,
    "encoding_audit": audit_jobs.encoding_audit,
    "duplicate_records_report": audit_jobs.duplicate_records_report,
    "validate_company_rows": audit_jobs.validate_company_rows,
    "validate_partner_rows": audit_jobs.validate_partner_rows,
    "dedupe_snapshot_rows": report_jobs.dedupe_snapshot_rows,
    "company_changes_by_month": report_jobs.company_changes_by_month,
    "partner_entries_exits": report_jobs.partner_entries_exits,
    "capital_changes": report_jobs.capital_changes,
    "size_class_migrations": report_jobs.size_class_migrations,
    "decode_qualification": report_jobs.decode_qualification,
    "decode_legal_nature": report_jobs.decode_legal_nature,
    "establishments_per_company": report_jobs.establishments_per_company,
    "top_partners": report_jobs.top_partners,
    "largest_partner_lists": report_jobs.largest_partner_lists,
    "partner_age_bands": report_jobs.partner_age_bands,
    "co_responsible_report": report_jobs.co_responsible_report,
    "cross_shard_partners": report_jobs.cross_shard_partners,
    "corporate_groups": report_jobs.corporate_groups,
    "ultimate_owners": report_jobs.ultimate_owners,
    "foreign_ownership_chains": report_jobs.foreign_ownership_chains,
    "link_company_owners": report_jobs.link_company_owners,
    "search_registry": search_jobs.search_registry,
    "company_profiles": report_jobs.company_profiles,
    "establishment_history": report_jobs.establishment_history,
    "resolve_persons": report_jobs.resolve_persons,
    "successor_companies": report_jobs.successor_companies,
    "delivery_status": ingest_jobs.delivery_status,
    "capital_quantiles_by_size": report_jobs.capital_quantiles_by_size,
    "approx_distinct_partners": report_jobs.approx_distinct_partners,
    "partner_document_kinds": report_jobs.partner_document_kinds,
    "partner_roles": report_jobs.partner_roles,
    "shared_masked_documents": report_jobs.shared_masked_documents,
    "profile_datasets": report_jobs.profile_datasets,
    "column_domains": report_jobs.column_domains,
    "sorted_domain": report_jobs.sorted_domain,
    "count_masked_documents": report_jobs.count_masked_documents,
    "top_by_capital": report_jobs.top_by_capital,
    "filter_companies": report_jobs.filter_companies,
    "search_establishment_names": report_jobs.search_establishment_names,
    "null_profile": report_jobs.null_profile,
    "snapshot_row_counts": report_jobs.snapshot_row_counts,
    "ingest_report": ingest_jobs.ingest_report,
    "tag_members": ingest_jobs.tag_members,
    "land_new_files": ingest_jobs.land_new_files,
    "missing_archives": ingest_jobs.missing_archives,
    "verify_copies": ingest_jobs.verify_copies,
    "late_files_report": ingest_jobs.late_files_report,
    "fetch_status": ingest_jobs.fetch_status,
}
