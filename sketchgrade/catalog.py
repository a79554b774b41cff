"""Every job of the library by name, for command-line use and tests."""

from __future__ import annotations

from .plans import audits, impacts, ingest, label_store, labels, molecule, profiles, progress, students, study, system
from .streaming import canvas as streaming

JOBS = {
    "annotation_ingest": ingest.annotation_ingest,
    "system_labels": labels.system_labels,
    "impact_labels": labels.impact_labels,
    "molecule_labels": labels.molecule_labels,
    "external_id_keys": labels.external_id_keys,
    "human_verdict_distribution": labels.human_verdict_distribution,
    "rater_summary": labels.rater_summary,
    "rater_disagreement": labels.rater_disagreement,
    "rater_agreement": labels.rater_agreement,
    "label_store_upsert": label_store.label_store_upsert,
    "label_coverage": audits.label_coverage,
    "impact_event_ingest": ingest.impact_event_ingest,
    "impact_latest_rows": impacts.impact_latest_rows,
    "impact_panel_features": impacts.impact_panel_features,
    "impact_transfer_check": impacts.impact_transfer_check,
    "impact_molecule_concentration_check": impacts.impact_molecule_concentration_check,
    "impact_activity_concentration_check": impacts.impact_activity_concentration_check,
    "impact_activity_molecule_check": impacts.impact_activity_molecule_check,
    "impact_level_checks": impacts.impact_level_checks,
    "impact_all_correct": impacts.impact_all_correct,
    "impact_feature_table": impacts.impact_feature_table,
    "impact_rule_confusion": impacts.impact_rule_confusion,
    "impact_rule_metrics": impacts.impact_rule_metrics,
    "impact_rule_tests": impacts.impact_rule_tests,
    "impact_rule_agreement_by_rater": impacts.impact_rule_agreement_by_rater,
    "category_levels": impacts.category_levels,
    "token_vocabulary_profile": impacts.token_vocabulary_profile,
    "molecule_event_ingest": ingest.molecule_event_ingest,
    "molecule_level_ranks": molecule.molecule_level_ranks,
    "molecule_gas_rule": molecule.molecule_gas_rule,
    "molecule_concentration_rule": molecule.molecule_concentration_rule,
    "molecule_absorption_rule": molecule.molecule_absorption_rule,
    "molecule_transfer_rule": molecule.molecule_transfer_rule,
    "molecule_feature_table": molecule.molecule_feature_table,
    "molecule_rule_agreement": molecule.molecule_rule_agreement,
    "molecule_rule_class_metrics": molecule.molecule_rule_class_metrics,
    "canvas_event_ingest": ingest.canvas_event_ingest,
    "canvas_latest_submission": system.canvas_latest_submission,
    "canvas_right_panel_objects": system.canvas_right_panel_objects,
    "canvas_points": system.canvas_points,
    "canvas_radius_pairs": system.canvas_radius_pairs,
    "canvas_location_groups": system.canvas_location_groups,
    "canvas_group_flags": system.canvas_group_flags,
    "canvas_deflection_counts": system.canvas_deflection_counts,
    "canvas_direction_counts": system.canvas_direction_counts,
    "canvas_extent_stats": system.canvas_extent_stats,
    "canvas_kind_counts": system.canvas_kind_counts,
    "system_deflection_rule": system.system_deflection_rule,
    "system_summary_features": system.system_summary_features,
    "system_feature_table": system.system_feature_table,
    "system_rule_agreement": system.system_rule_agreement,
    "feature_pair_profile": profiles.feature_pair_profile,
    "approx_extent_quantiles": profiles.approx_extent_quantiles,
    "train_test_split": study.train_test_split,
    "boosted_tree_training": study.boosted_tree_training,
    "held_out_predictions": study.held_out_predictions,
    "impact_model_confusion": study.impact_model_confusion,
    "molecule_scoring_study": study.molecule_scoring_study,
    "impact_scoring_study": study.impact_scoring_study,
    "system_scoring_study": study.system_scoring_study,
    "student_scorecard": progress.student_scorecard,
    "label_review_queue": progress.label_review_queue,
    "attempt_progress": progress.attempt_progress,
    "rater_pair_kappa": progress.rater_pair_kappa,
    "model_reports": study.model_reports,
    "unseen_student_study": students.unseen_student_study,
    "rule_agreement_uncertainty": students.rule_agreement_uncertainty,
    "fitted_model_rules": study.fitted_model_rules,
    "model_feature_use": study.model_feature_use,
    "stored_model_scores": study.stored_model_scores,
    "daily_activity": audits.daily_activity,
    "approx_daily_students": audits.approx_daily_students,
    "late_arrival_profile": audits.late_arrival_profile,
    "duplicate_event_audit": audits.duplicate_event_audit,
    "submission_session_stats": audits.submission_session_stats,
    "submissions_per_student": audits.submissions_per_student,
    "hot_account_profile": audits.hot_account_profile,
    "stream_latest_submission": streaming.stream_latest_submission,
    "stream_daily_active_students": streaming.stream_daily_active_students,
    "stream_system_scores": streaming.stream_system_scores,
}
