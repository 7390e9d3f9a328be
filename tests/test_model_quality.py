"""Jobs that judge, explain and compare models, against the same model in NumPy."""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
import pytest
from plain_model import TERMS, PlainModel, auc, usable
from tidemark.plans import model_jobs, model_quality
from tidemark.session import checkpoint_root


def _dir(spark, name):
    return f"{checkpoint_root(spark)}/test-{name}-{uuid.uuid4().hex}"


def _table(root, name):
    return pd.read_parquet(f"{root}/{name}.parquet")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_segments_match_models_fitted_on_the_other_folds(spark, root):
    rows = usable(_table(root, "passengers"), labelled=True).reset_index(drop=True)
    fold = rows.passenger_id % 3
    rows["p"] = 0.0
    for k in range(3):
        rows.loc[fold == k, "p"] = PlainModel(rows[fold != k]).probabilities(rows[fold == k])
    got = {(r["column"], r.value): r for r in model_quality.evaluate_by_segment(spark, root).collect()}
    seen = 0
    for column in ("sex", "embarked", "pclass"):
        text = [None if pd.isna(v) else v if isinstance(v, str) else str(int(v)) for v in rows[column]]
        for value in set(text):
            part = rows[[t == value for t in text]]
            row = got[(column, value)]
            seen += 1
            assert row.n == len(part)
            assert row.observed_rate == pytest.approx(part.survived.mean(), abs=1e-12)
            assert row.mean_probability == pytest.approx(part.p.mean(), abs=1e-5)
            assert row.accuracy == pytest.approx(((part.p > 0.5) == part.survived).mean(), abs=1e-9)
            want = auc(part.survived, part.p.round(9))
            assert row.auc == (None if want is None else pytest.approx(want, abs=1e-3))
    assert seen == len(got)


def test_contributions_add_up_to_the_log_odds(spark, root):
    model = PlainModel(_table(root, "passengers"))
    train = usable(_table(root, "passengers"))
    average = model.features(train[train.survived.notna()]).mean(axis=0)
    at_average = model.coefficients[0] + average @ model.coefficients[1:]
    test = usable(_table(root, "passengers_test"))
    got = model_quality.explain_scores(spark, root).toPandas()
    assert len(got) == 7 * len(test)
    # Repeated passengers have equal rows, so one of each is enough.
    one_each = test.drop_duplicates("passenger_id")
    wide = got.drop_duplicates(["passenger_id", "feature"]).pivot(index="passenger_id", columns="feature", values=["value", "contribution"])
    wide = wide.loc[one_each.passenger_id]
    assert np.allclose(wide["value"][list(TERMS)].to_numpy(), model.features(one_each), atol=1e-9)
    assert np.allclose(wide["contribution"].sum(axis=1) + at_average, model.log_odds(one_each), atol=1e-4)


def test_candidates_match_models_with_the_extra_feature(spark, root):
    rows = usable(_table(root, "passengers"), labelled=True).copy()
    everyone = pd.concat([_table(root, "passengers"), _table(root, "passengers_test")])
    rows["party_size"] = rows.ticket.map(everyone.groupby("ticket").passenger_id.nunique())
    rows["fare_per_person"] = rows.fare / rows.party_size
    rows["is_alone"] = ((rows.sibsp + rows.parch) == 0).astype(int)
    titles = rows.name.str.extract(r"^[^,]*,([^.]*)\.", expand=False).str.strip(" ")
    rows["title"] = titles.where(titles.notna() & (titles != ""), None)
    decks = rows.cabin.str.lstrip(" ").str[:1]
    rows["deck"] = decks.where(decks.notna() & (decks != ""), None)
    got = {r.candidate: r for r in model_quality.candidate_feature_gain(spark, root).collect()}
    assert set(got) == {"none", "is_alone", "title", "deck", "party_size", "fare_per_person"}
    fold = rows.passenger_id % 3
    for name, row in got.items():
        terms = TERMS if name == "none" else (*TERMS, name)
        aucs = [
            auc(rows[fold == k].survived, PlainModel(rows[fold != k], terms).probabilities(rows[fold == k]).round(9)) for k in range(3)
        ]
        assert row.cv_auc == pytest.approx(np.mean(aucs), abs=1e-4)
        assert row.gain == pytest.approx(row.cv_auc - got["none"].cv_auc, abs=1e-12)


def _usable_test(spark, root):
    from tidemark.operators.features import conform, split_usable

    return split_usable(conform(spark.read.parquet(f"{root}/passengers_test.parquet")))[0]


def test_tuning_matches_models_fitted_on_the_other_folds(spark, sf001):
    rows = usable(_table(sf001, "passengers"), labelled=True)
    fold = rows.passenger_id % 3
    want = {}
    for reg in (0.01, 0.1, 0.5):
        parts = [(rows[fold == k], PlainModel(rows[fold != k], reg=reg)) for k in range(3)]
        want[reg] = np.mean([auc(held_out.survived, model.probabilities(held_out)) for held_out, model in parts])
    got = model_jobs.cross_validate(spark, sf001).collect()
    assert {(r.reg_param, r.max_iter) for r in got} == {(r, i) for r in (0.01, 0.1, 0.5) for i in (10, 20, 30)}
    for r in got:
        assert r.cv_auc == pytest.approx(want[r.reg_param], abs=5e-3 if r.max_iter == 10 else 1e-3)
    best = min(got, key=lambda r: (-r.cv_auc, r.reg_param, r.max_iter))
    assert [(r.reg_param, r.max_iter) for r in got if r.best] == [(best.reg_param, best.max_iter)]
