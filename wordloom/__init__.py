"""Word co-occurrence counts, word vectors and their evaluation, on PySpark DataFrames."""

from wordloom.errors import DivergedError, SchemaError, StorageError
from wordloom.settings import Pacing, TrainingSettings, VocabularyRule, Weighting

__all__ = [
    "DivergedError",
    "Pacing",
    "SchemaError",
    "StorageError",
    "TrainingSettings",
    "VocabularyRule",
    "Weighting",
]
