"""Which models the learning job fits."""
from gamepulse.plans import learning


def test_importance_fits_only_the_forest(monkeypatch):
    fitted = []

    def fit(train, *, names=None, **settings):
        fitted.append(names)
        return {name: name for name in names or ("decision_tree", "random_forest", "gradient_boost")}

    monkeypatch.setattr(learning.M, "fit_models", fit)
    monkeypatch.setattr(learning.M, "feature_importance", lambda forest, spark: forest)
    monkeypatch.setattr(learning.LearningJob, "train_rows", lambda job: None)
    job = learning.LearningJob.__new__(learning.LearningJob)
    job.spark, job._models, job.num_trees, job.gbt_rounds = None, None, 1, 1
    assert job.importance() == "random_forest" and fitted == [("random_forest",)]
