"""Text, CSV and matrix outputs: exact round trips through the files written."""

import ast
import glob
import os

from quarry.plans import recommender_jobs
from support import data_dir


def read_text(folder):
    parts = sorted(glob.glob(os.path.join(folder, "part-*")))
    lines = []
    for p in parts:
        with open(p, encoding="utf-8") as f:
            lines += f.read().split("\n")[:-1]
    return parts, lines


def test_matrix_lines_in_user_order(spark, scratch):
    d = data_dir("sf0.001")
    out = os.path.join(scratch, "matrix")
    rows = recommender_jobs.dense_interaction_rows(spark, d, out)
    _, lines = read_text(out)
    expected = [",".join(map(str, r.ratings)) for r in rows.orderBy("user_id").collect()]
    assert lines == expected
    sub = os.path.join(scratch, "submission")
    flags = recommender_jobs.ensemble_submission_job(spark, d, sub)
    _, sub_lines = read_text(sub)
    by_user = {}
    for r in flags.collect():
        by_user.setdefault(r.user_id, {})[r.business_id] = r.flag
    assert sub_lines == [",".join(str(by_user[u][c]) for c in range(100)) for u in sorted(by_user)]
