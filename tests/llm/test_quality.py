"""The quality model: accuracy on rows it has not seen, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from canopy.llm import quality

COLUMNS = "doc_id long, quality int, text string, size double, score string, numbers string"


def made_up_rows(rng, n):
    """Made up for the test: prose is good; tables of codes are not; prose is not good either if it both pleads and sells."""
    rows = []
    for i in range(n):
        words = [rng.choice(["field", "river", "stone", "cloud", "garden", "window"]) for _ in range(rng.randrange(20, 60))]
        please, buy, table = rng.random() < 0.4, rng.random() < 0.4, rng.random() < 0.2
        text = " ".join(words + ["please"] * please + ["buy"] * buy)
        rows.append((i, int(not table and not (please and buy)), " | ".join(f"{w}{i}" for w in words) if table else text, float(i), "x", "y"))
    return rows


def test_held_out_rows_are_told_apart(spark):
    rng = random.Random(4)
    model = quality.train_quality_model(spark.createDataFrame(made_up_rows(rng, 1500) + [(0, None, "x", None, "", ""), (0, 7, "x", 1.0, "", "")], COLUMNS), ["size"])
    scored = quality.score_quality(spark.createDataFrame(made_up_rows(rng, 600), COLUMNS), model, ["size"]).toPandas()
    assert (scored["predicted"] == scored["quality"]).mean() > 0.95
    odd = [(1, None, None, None, "", ""), (2, None, "", float("nan"), "", ""), (3, None, "word " * 50_000, float("inf"), "", ""), (4, None, " \n\n", -1.0, "", "")]
    scores = [r["score"] for r in quality.score_quality(spark.createDataFrame(odd, COLUMNS), model, ["size"]).collect()]
    assert len(scores) == 4 and np.isfinite(scores).all()


@pytest.mark.parametrize("labels, score", [([], 0), ([0, 0], 0), ([1, 1], 1)])
def test_one_label_gives_one_score(spark, labels, score):
    model = quality.train_quality_model(spark.createDataFrame([(0, q, "text", 1.0, "", "") for q in labels], COLUMNS))
    got = quality.score_quality(spark.createDataFrame(made_up_rows(random.Random(1), 5), COLUMNS), model).collect()
    assert {round(r["score"], 6) for r in got} == {score}
