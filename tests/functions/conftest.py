"""Fixture for evaluating a column expression against a list of inputs."""

import pytest

from forgelake.sources.tables import create_local_df


@pytest.fixture
def evaluate(spark):
    """Return a function that maps each input (a scalar or a tuple matching the schema) to its result."""

    def evaluate_expression(expression, schema, inputs):
        input_rows = [
            value if isinstance(value, tuple) else (value,) for value in inputs
        ]
        result_rows = (
            create_local_df(spark, input_rows, schema).select(expression).collect()
        )
        return {value: row[0] for value, row in zip(inputs, result_rows, strict=True)}

    return evaluate_expression
