import numpy as np

from ferry.llm.quality import GOOD, STATISTICS, fit_documents, fit_quality, good_documents, score_documents


def test_held_out_documents_are_told_apart(spark, tables):
    documents, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    scored = score_documents(documents, labels).join(labels, "doc_id").where("held_out").collect()
    right = sum((r["score"] >= GOOD) == (r["quality"] == 1) for r in scored)
    assert len(scored) > 40 and right >= 0.97 * len(scored)


def test_odd_rows(spark, odd_documents):
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (None, 1), (7, 1), (7, 0)], "doc_id long, quality int")
    for known in (labels, labels.limit(0), labels.where("quality = 1")):
        scores = [r["score"] for r in score_documents(odd_documents, known).collect()]
        assert len(scores) == odd_documents.count() and all(0 <= s <= 1 for s in scores)
    good = good_documents(odd_documents, fit_documents(odd_documents, labels.limit(0)))
    assert good.columns == odd_documents.columns and good.count() == odd_documents.count()
    assert score_documents(odd_documents.limit(0), labels).count() == 0


def test_model_matches_a_plain_discriminant(spark):
    rng = np.random.default_rng(8)
    d = len(STATISTICS)
    parts = [rng.standard_normal((n, d)) @ rng.standard_normal((d, d)) * 0.3 + shift for n, shift in ((150, 0.0), (90, 0.4))]
    rows = [(x.tolist(), label) for label, part in enumerate(parts) for x in part]
    model = fit_quality(spark.createDataFrame(rows, "statistics array<double>, quality int").repartition(7), shrink=0.1)

    points = np.concatenate(parts)
    variances = np.average([part.var(axis=0) for part in parts], axis=0, weights=[150, 90]) + 1e-4
    densities = []
    for part in parts:
        covariance = 0.9 * np.cov(part.T, bias=True) + 0.1 * np.diag(variances)
        away = points - part.mean(axis=0)
        distance = np.einsum("ij,jk,ik->i", away, np.linalg.inv(covariance), away)
        densities.append(np.log(len(part) / 240) - 0.5 * (np.linalg.slogdet(covariance)[1] + distance))
    assert np.allclose(np.sinh(model.difference(points)), densities[1] - densities[0])
    scores = model.score(points)
    assert (np.diff(scores[np.argsort(densities[1] - densities[0])]) >= -1e-12).all()
