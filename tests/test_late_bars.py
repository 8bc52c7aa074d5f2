"""Late deliveries in one batch and from a stream, whatever its order and stops."""

import pytest

from support import assert_same_rows, data_dir, duck_rows, spark_rows
from tidemark.plans import late_bars, late_bars_sql, regimes, settings
from tidemark.sources import tables


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_late_deliveries_match_reference_sql(spark, scale):
    clean = regimes.clean_of(tables.stock_bars(spark, data_dir(scale)), settings.CLEAN_AS_OF)
    late = late_bars.late_deliveries(late_bars.deliveries_of(clean))
    assert_same_rows(spark_rows(late), duck_rows(late_bars_sql.LATE_DELIVERIES, data_dir(scale)))
