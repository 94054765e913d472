"""DuckDB SQL for the queries that apply the saved network."""

from starcast.plans.shared_sql import (
    CSV_PAIRS,
    PARAMETERS,
    SCORABLE,
    USABLE,
    predictions,
)

_TEST_PAIRS = f"SELECT * FROM ({CSV_PAIRS}) WHERE subset = 'test'"

MLP_PREDICT = f"""
    SELECT example_id, prediction
    FROM rated_examples LEFT JOIN ({predictions(SCORABLE, "example_id")}) USING (example_id)"""

MLP_VALIDATE = f"""
    SELECT line_no, label, prediction
    FROM ({_TEST_PAIRS}) JOIN ({predictions(_TEST_PAIRS, "line_no")}) USING (line_no)"""

SINK_CSV_PREDICTIONS = f"""
    SELECT example_id, prediction, label FROM ({USABLE}) JOIN ({MLP_PREDICT}) USING (example_id)"""

RMSE = (
    f"SELECT sqrt(avg((prediction - label) ^ 2)) AS rmse FROM ({SINK_CSV_PREDICTIONS})"
)

MLP_SAVE_LOAD = f"SELECT *, ({RMSE}) AS rmse FROM ({PARAMETERS})"

RMSE_BY_RATING = f"""
    SELECT label, count(*) AS n, avg(prediction) AS mean_prediction,
        sqrt(avg((prediction - label) ^ 2)) AS rmse, ({RMSE}) AS overall_rmse
    FROM ({SINK_CSV_PREDICTIONS}) GROUP BY label"""
