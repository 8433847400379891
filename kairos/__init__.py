"""kairos: time-series preparation and analysis as lazy Spark DataFrame operations.

Operators (``kairos.operators``) bucket, pad, slice, window, join, reshape,
profile, correlate, smooth, extend and forecast many series at once.  Jobs
(``kairos.plans``) apply them to the marketing tables: mailing-list opt-ins,
hourly web traffic and weekly shop revenue.  ``kairos.streaming`` keeps the
current-state tables up to date from exports read as streams.
"""

from kairos.operators.aggregate import summarise_by_time
from kairos.operators.correlation import acf_pacf, lagged_products
from kairos.operators.forecast import forecast, trend_fit, trend_predict
from kairos.operators.holidays import holiday_features, nyse_holidays
from kairos.operators.index import future_frame, make_index
from kairos.operators.join import join_by_time
from kairos.operators.latest import latest_per_key, merge_latest
from kairos.operators.pad import pad_by_time
from kairos.operators.profile import missing_profile
from kairos.operators.reshape import filter_by_time, pivot_longer
from kairos.operators.smooth import smooth_trend
from kairos.operators.window import mutate_by_time, standardize

__all__ = [
    "acf_pacf",
    "filter_by_time",
    "forecast",
    "future_frame",
    "holiday_features",
    "join_by_time",
    "lagged_products",
    "latest_per_key",
    "make_index",
    "merge_latest",
    "missing_profile",
    "mutate_by_time",
    "nyse_holidays",
    "pad_by_time",
    "pivot_longer",
    "smooth_trend",
    "standardize",
    "summarise_by_time",
    "trend_fit",
    "trend_predict",
]
