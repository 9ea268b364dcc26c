"""Rule suites stored as JSON files, one per dataset::

    {
      "expectation_suite_name": "orders",
      "expectations": [
        {
          "expectation_type": "expect_column_values_to_not_be_null",
          "kwargs": {"column": "item_id", "mostly": 0.99}
        }
      ]
    }

``mostly`` is the fraction of rows that must pass and defaults to 1. Other fields are ignored.
"""

from pyspark.sql import SparkSession

from smeltery.quality.rules import Rule, Suites

# Maps the expectation types used in suite files to rule types.
RULE_TYPES = {
    "expect_column_values_to_not_be_null": "not_null",
    "expect_column_values_to_be_unique": "unique",
}

_EXPECTATION_SCHEMA = (
    "expectation_type: string, kwargs: struct<column: string, mostly: decimal(10, 9)>"
)
_SUITE_SCHEMA = (
    f"expectation_suite_name string, expectations array<struct<{_EXPECTATION_SCHEMA}>>"
)


def read_suites(spark: SparkSession, folder: str) -> Suites:
    """Read the suites from a folder's ``.json`` files, keyed by dataset name.

    Raises:
        ValueError: if there are no suites or one is invalid, so that a gate cannot silently pass.
    """
    reader = spark.read.options(
        multiLine=True, mode="FAILFAST", pathGlobFilter="*.json"
    )
    suites: dict[str, list[Rule]] = {}
    for name, expectations in reader.json(folder, _SUITE_SCHEMA).collect():
        if name is None or expectations is None:
            raise ValueError(
                f"a file in {folder} lacks its suite's name or expectations"
            )
        rules = suites.setdefault(name, [])
        for expectation_type, kwargs in expectations:
            if (
                expectation_type not in RULE_TYPES
                or kwargs is None
                or kwargs.column is None
            ):
                raise ValueError(
                    f"suite {name} has an unknown or incomplete expectation: {expectation_type}"
                )
            tolerance = 0 if kwargs.mostly is None else 1 - kwargs.mostly
            rules.append(
                Rule(
                    RULE_TYPES[expectation_type],
                    kwargs.column,
                    tolerance=float(tolerance),
                )
            )
    if not suites:
        raise ValueError(f"there are no suite files in {folder}")
    return suites
