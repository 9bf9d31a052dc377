"""Feature vectors for the linear models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Transformer
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler

AGE_COLUMN = "patient_age_at_encounter_start_years"
VISIT_TYPE_COLUMNS = ("encounter_class", "encounter_code")

_NUM_HASH_BUCKETS = 512


def build_feature_stages(
    numeric_features: Mapping[str, str], categorical_columns: Sequence[str]
) -> list[Transformer]:
    """Build stages that assemble ``features`` from named SQL expressions and categorical columns.

    Feature hashing avoids fitting a vocabulary and needs no special handling for unseen or null
    categories.
    """
    select_list = ", ".join(
        f"{expr} AS {name}" for name, expr in numeric_features.items()
    )
    return [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        FeatureHasher(
            numFeatures=_NUM_HASH_BUCKETS,
            inputCols=list(categorical_columns),
            outputCol="hashed",
        ),
        VectorAssembler(inputCols=[*numeric_features, "hashed"], outputCol="features"),
    ]
