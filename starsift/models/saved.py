"""Save a classifier with its preprocessor, and detect the model type when loading."""

from starsift.concurrency import run_concurrently
from starsift.models.ensemble import Ensemble
from starsift.models.forest import ForestClassifier
from starsift.models.neural import NeuralClassifier
from starsift.operators.preprocessing import Preprocessor
from starsift.sources import filesystem
from starsift.sources.store import Store

MODEL_NAME = "model"

Classifier = NeuralClassifier | ForestClassifier | Ensemble


def save_scorer(store: Store, model: Classifier, preprocessor: Preprocessor) -> None:
    """Publish a model and the preprocessor used for its training data as a single version."""
    with store.publish(MODEL_NAME) as folder:
        run_concurrently(
            store.spark,
            lambda: model.write_to(folder),
            lambda: preprocessor.write_to(folder),
        )


def saved_scorer(store: Store) -> tuple[Classifier, Preprocessor]:
    """Load the model and preprocessor saved by :func:`save_scorer` for scoring raw text."""
    artifacts = run_concurrently(
        store.spark,
        lambda: load_model(store),
        lambda: Preprocessor.load(store, MODEL_NAME),
    )
    return tuple(artifacts)


def load_model(store: Store, name: str = MODEL_NAME) -> Classifier:
    """Load the network, forest or ensemble saved as ``name``. Raise an error if none exists."""
    artifacts = (
        filesystem.list_names(store.spark, store.current(name))
        if store.has(name)
        else []
    )
    if "votes" in artifacts:
        return Ensemble.load(store, name)
    if "terms" in artifacts:
        return ForestClassifier.load(store, name)
    return NeuralClassifier.load(store, name)
