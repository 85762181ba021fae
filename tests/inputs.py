"""Declare each query's input tables. A query must be able to run with only those tables."""

from pathlib import Path

# Maps input tables (without the "raw_" prefix) to the queries allowed to read them.
QUERIES_BY_INPUT_TABLE = {
    "activity_feed": "live_daily_encounters",
    "extract_lines": "read_csv_extracts stage_allergies stage_observations",
    "encounters": "check_time_order sample_cohort stage_encounters",
    "organizations": "stage_organizations",
    "patients": "stage_patients",
    "payers": "stage_payers",
    "providers": "stage_providers",
    "record_requests": "resolve_id_chains",
    "activity_feed encounters": "check_value_domains",
    "activity_feed organizations": "live_facility_status",
    "encounters patients": (
        "approx_claim_percentiles assign_surrogate_keys cost_by_segment cost_distribution "
        "demographic_summary department_utilization monthly_trend patient_demographics "
        "patient_flow select_cohort stream_encounter_ingest upsert_patient_documents"
    ),
    "activity_feed encounters patients": "live_patient_total reconcile_layers",
    "extract_lines encounters patients": "link_clinical_extracts",
    "conditions encounters patients": (
        "active_condition_patients build_conditions chronic_burden comorbidity_overlap "
        "comorbidity_patterns condition_cooccurrence condition_prevalence extreme_cost_patients "
        "high_cost_patients live_condition_leaderboard multimorbidity_cost_ratio patient_history "
        "patient_segments predict_readmission risk_scores search_conditions top_conditions "
        "top_diagnoses"
    ),
    "encounters organizations patients": (
        "approx_facility_patients dashboard_alerts facility_access facility_costs "
        "facility_peak_load facility_performance facility_stays forecast_facility_demand "
        "frequent_visitors length_of_stay occupancy_heatmap readmission_rates"
    ),
    "encounters organizations providers": "build_providers",
    "encounters patients procedures": "build_procedures",
    "encounters patients providers": (
        "overloaded_providers provider_daily_workload workload_concentration"
    ),
    "activity_feed encounters organizations patients": (
        "live_facility_totals live_utilization_alerts run_live_dashboard"
    ),
    "conditions encounters organizations patients": (
        "export_staff_dashboard leaderboards operational_metrics refresh_dashboard_snapshot "
        "run_clinical_queries run_population_analytics"
    ),
    "conditions encounters patients record_requests": "lookup_documents",
    "encounters medications patients payers": "build_medications",
    "encounters organizations patients providers": (
        "derive_appointments export_ordered_reports provider_workload"
    ),
    "encounters patients payer_transitions payers": (
        "build_payer_transitions coverage_gaps payer_coverage_mix"
    ),
    "activity_feed conditions encounters organizations patients": "export_executive_dashboard",
    "conditions encounters organizations patients providers": "run_operations_reports",
    "encounters medications patients payers procedures": "diagnosis_cost_drivers",
    "encounters organizations patients payers providers": "build_encounters check_unique_keys",
    "conditions encounters medications patients payers procedures": "nest_clinical_history",
    "conditions encounters medications organizations patients payers procedures providers": (
        "export_documents_json export_fhir_resources migrate_patient_documents"
    ),
    (
        "conditions encounters medications organizations patients payer_transitions payers "
        "procedures providers"
    ): (
        "audit_unreadable_values build_relational_model check_references check_required_values "
        "roll_model_forward"
    ),
    (
        "extract_lines conditions encounters medications organizations patients payer_transitions"
        " payers procedures providers"
    ): "load_staging_area refresh_all_layers",
    (
        "conditions encounters medications organizations patients payer_transitions payers "
        "procedures providers record_requests"
    ): "cascade_delete cascade_rekey",
    (
        "activity_feed extract_lines conditions encounters medications organizations patients "
        "payer_transitions payers procedures providers"
    ): "refresh_into_live_dashboard",
}


def isolate_query_inputs(query_name: str, landing_dir: str, folder: Path) -> str:
    """Symlink the query's input tables into ``folder`` and return its path.

    Return ``landing_dir`` if the query has no declared inputs.
    """
    for tables, queries in QUERIES_BY_INPUT_TABLE.items():
        if query_name in queries.split():
            folder.mkdir()
            for table_path in Path(landing_dir).iterdir():
                if table_path.stem.removeprefix("raw_") in tables.split():
                    (folder / table_path.name).symlink_to(table_path)
            return str(folder)
    return landing_dir
