"""Jobs checked against DuckDB SQL that states what they return."""

from __future__ import annotations

import pytest

from riskprep.plans import evaluation as EV
from riskprep.plans import preparation as PR
from riskprep.plans import profiling as PF
from riskprep.plans import repayment as RE
from riskprep.streaming import runs as ST
from tests.compare import duck, rows_equal

CASES = [
    (PF.label_counts, PF.LABEL_COUNTS_SQL),
    (PF.status_value_counts, PF.STATUS_VALUE_COUNTS_SQL),
    (PF.member_loan_counts, PF.MEMBER_LOAN_COUNTS_SQL),
    (PF.head_rows, PF.HEAD_ROWS_SQL),
    (PF.tail_rows, PF.TAIL_ROWS_SQL),
    (PR.parse_rates, PR.PARSE_RATES_SQL),
    (PR.installment_ratio, PR.INSTALLMENT_RATIO_SQL),
    (PR.recode_status, PR.RECODE_STATUS_SQL),
    (PR.ordinal_encode, PR.ORDINAL_ENCODE_SQL),
    (PR.validate_loans, PR.VALIDATE_LOANS_SQL),
    (PR.grade_delinquency_summary, PR.GRADE_DELINQUENCY_SUMMARY_SQL),
    (PR.bad_rate_by_purpose_term, PR.BAD_RATE_BY_PURPOSE_TERM_SQL),
    (PR.drop_columns, PR.DROP_COLUMNS_SQL),
    (EV.accuracy_by_model, EV.ACCURACY_BY_MODEL_SQL),
    (EV.confusion_matrix, EV.CONFUSION_MATRIX_SQL),
    (EV.correct_predictions, EV.CORRECT_PREDICTIONS_SQL),
    (EV.attach_labels, EV.ATTACH_LABELS_SQL),
    (EV.roc_auc_by_model, EV.ROC_AUC_BY_MODEL_SQL),
    (EV.pr_auc_by_model, EV.PR_AUC_BY_MODEL_SQL),
    (EV.precision_recall_curve, EV.PRECISION_RECALL_CURVE_SQL),
    (EV.attach_scores, EV.ATTACH_SCORES_SQL),
    (EV.compare_models, EV.COMPARE_MODELS_SQL),
    (RE.borrower_burden, RE.BORROWER_BURDEN_SQL),
    (RE.repayment_survival, RE.REPAYMENT_SURVIVAL_SQL),
    (EV.hard_prediction_areas, EV.HARD_PREDICTION_AREAS_SQL),
    (EV.class_metrics, EV.CLASS_METRICS_SQL),
    (EV.evaluate_scores, EV.EVALUATE_SCORES_SQL),
    (EV.write_prediction_pairs, EV.WRITE_PREDICTION_PAIRS_SQL),
    (ST.stream_status_counts, ST.STREAM_STATUS_COUNTS_SQL),
    (ST.stream_validate_loans, PR.VALIDATE_LOANS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    rows_equal(job(spark, data_dir), duck(data_dir, sql), rel=1e-9, abs_tol=1e-9)
