"""Explicit schemas for input tables. No schema is inferred, and all timestamps are timezone-naive UTC."""

# The fields of a court file, in file order.
RECORD_COLUMNS = tuple("""
    row_num id case_number caption name dob party_type court court_id case_type filing_date status
    court_system checksum misc last_scrape not_found_at created_at updated_at tracking_number
    case_type_code location defendant plaintiff error versions parser cjis sentence_length
    """.split())

_RECORD_DDL = ", ".join(f"{name} string" for name in RECORD_COLUMNS)

_FILE_DETAILS_DDL = """
    title string, description string, download_url string, media_type string, format string,
    size_bytes bigint, temporal_start date, temporal_end date"""

_DISTRIBUTION_DDL = f"""
    distribution_id string, {_FILE_DETAILS_DDL}, conforms_to string, checksum string, created_at timestamp_ntz"""

_CATALOG_DDL = """
    asset string, column_name string, table_kind string, data_type string, first_seen date, last_seen date,
    marked_deleted boolean"""

SCHEMAS = {
    "intake_files": "file_name string, modified_at timestamp_ntz, content string",
    "source_data": f"source_id bigint, load_id bigint, {_RECORD_DDL}, loaded_at timestamp_ntz",
    "case_types": """
        case_type string, subtype string, case_count int, notes string, col5 string, col6 string,
        col7 string, created_at timestamp_ntz""",
    "file_load_metadata": """
        load_id bigint, file_name string, file_path string, file_size_bytes bigint, rows_loaded bigint,
        load_started_at timestamp_ntz, load_completed_at timestamp_ntz, load_status string,
        error_message string, file_hash string, court_name string, data_date date""",
    "source_id_ranges": "load_id bigint, last_position bigint, shift bigint",
    "case_counts": "court string, category string, case_rows bigint, latest_filing date",
    "cases": """
        row_id bigint, case_number string, caption string, name string, birth_date string, role string,
        court string, case_type string, file_date date, case_status string, court_system string,
        create_date string, update_date string, court_location string, versions string, category string,
        source_id bigint, run int, load_id bigint, load_completed_at timestamp_ntz, processed_at timestamp_ntz""",
    "governance_entity": """
        entity_id string, kind string, name string, description string, parent_id string, acronym string,
        email string, organization string, tag_type string, policy_type string, authority string,
        effective_date date, review_cycle_days int, requires_approval boolean, approval_authority string,
        classification_level string, responsibilities string, authority_level string,
        glossary_category string, created_at timestamp_ntz, updated_at timestamp_ntz""",
    "dataset": f"""
        dataset_id string, title string, description string, source_identifier string, agency_id string,
        created_at timestamp_ntz, updated_at timestamp_ntz, landing_page string, license string,
        public_access_level string, is_sensitive boolean, source_modified timestamp_ntz,
        harvest_timestamp timestamp_ntz, distributions array<struct<{_DISTRIBUTION_DDL}>>""",
    "distribution": f"{_DISTRIBUTION_DDL}, dataset_id string",
    "dataset_link": """
        link_id string, kind string, dataset_id string, entity_id string, assigned_by string,
        assigned_on timestamp_ntz, notes string, tag_source string, condition_type string,
        condition_value string, condition_text string, enforced_by string, person_id string, scope string,
        start_date date, end_date date""",
    "access_audit": """
        record_id string, kind string, dataset_id string, actor string, recorded_on timestamp_ntz,
        status string, detail string, linked_id string""",
    "access_decisions": """
        request_id string, decision_id string, dataset_id string, decision_type string,
        requested_on timestamp_ntz, decided_on timestamp_ntz, timing string""",
    "dataset_versions": "source_identifier string, applied struct<submitted_at timestamp_ntz, submission_id bigint>",
    "dataset_lineage": """
        dataset_lineage_id string, upstream_dataset_id string, downstream_dataset_id string,
        lineage_type string, transformation_summary string, recorded_on timestamp_ntz""",
    "lineage_request": "request_id bigint, dataset_id string, direction string, max_depth int",
    "metadata_submission": f"""
        submission_id bigint, submitted_at timestamp_ntz, source_identifier string, title string,
        description string, landing_page string, license string, public_access_level string,
        is_sensitive boolean, source_modified timestamp_ntz,
        agency struct<name string, acronym string, description string, email string>,
        steward struct<
            full_name string, email string, organization string, role_name string, assigned_by string,
            notes string>,
        distributions array<struct<{_FILE_DETAILS_DDL}>>,
        tags array<struct<name string, tag_type string, description string>>,
        policies array<struct<name string, assigned_by string, notes string>>,
        markings array<struct<name string, assigned_by string, notes string>>,
        conditions array<struct<
            policy_name string, use_case string, condition_type string, condition_value string,
            condition_text string, enforced_by string>>""",
    "catalog_inventory": """
        crawled_on date, database_name string, schema_name string, table_name string, table_kind string,
        column_name string, data_type string, derived_from array<struct<asset string, column_name string>>,
        sample_values array<string>, steward_tag string""",
    "crawled_catalog": _CATALOG_DDL,
    "warehouse_catalog": _CATALOG_DDL,
    "catalog_lineage": """
        job string, source string, target string, origin string, scope string, first_seen date, last_seen date""",
    "query_log": """
        query_id bigint, executed_at timestamp_ntz, user_name string, statement_kind string,
        tables_read array<string>, table_written string, duration_ms bigint, rows_returned bigint""",
    "daily_table_usage": "day date, asset string, read_queries bigint, write_queries bigint, total_duration_ms bigint",
}

# Primary key column of each table.
ROW_KEYS = {
    "source_data": "source_id",
    "file_load_metadata": "load_id",
    "governance_entity": "entity_id",
    "dataset": "dataset_id",
    "distribution": "distribution_id",
    "dataset_link": "link_id",
    "access_audit": "record_id",
    "dataset_lineage": "dataset_lineage_id",
}
