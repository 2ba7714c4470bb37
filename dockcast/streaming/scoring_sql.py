"""DuckDB reference SQL for the output of the scoring stream once it has caught up."""

from dockcast.plans.scoring_sql import BATCH_PREDICTIONS

STREAMED_PREDICTIONS = f"""
SELECT batch_id, station_id, city, local_date, local_time, prediction, batch_id = max(batch_id) OVER () AS published
FROM ({BATCH_PREDICTIONS})
"""
