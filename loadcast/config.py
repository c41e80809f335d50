"""Default parameters of the load-forecasting workload.

The values below are the workload's defaults: feature windows, thresholds,
loss weights and the model search space.
"""

KEY = "station_ref_id"
TS = "ts"
POOLED_TS = "energy_date"

# The two forecast targets and the feature prefix used for each.
TARGETS = ("total_active_power", "not_use_power")
PREFIX = {"total_active_power": "power", "not_use_power": "not_use_power"}

STEP_MINUTES = 15
STEPS_PER_DAY = 96
PAST_STEPS = 672
FUTURE_STEPS = 672
TRAIN_SHARE = 0.8

# Short lags, rolling frame sizes and the rolling-quantile frame, in rows.
SHORT_LAGS = (1, 2, 4, 8, 12, 24, 48, 96)
ROLLING_SIZES = (4, 8, 12, 24, 48, 96)
QUANTILE_FRAME = 48
# Same slot one and two weeks earlier, in rows.
WEEKLY_LAGS = (("lag7d", 672), ("lag14d", 1344))
TEMP_DIFFS = (1, 24)
HOLIDAY_PROXIMITY = (1, 2, 3)

# Defaults for inputs that lack a column: share of total load that is not
# controllable, and weather values (temp degC, humidity %, wind m/s, code).
SECONDARY_SHARE = 0.7
DEFAULT_WEATHER = {"temp": 25.0, "humidity": 60.0, "windSpeed": 5.0, "code": 999}
WEATHER_MEASURES = ("temp", "humidity", "windSpeed")
UNKNOWN_CODE = 999

# Working hours counted as peak, in minutes after midnight (08:30 to 17:30).
PEAK_START_MINUTE = 510
PEAK_END_MINUTE = 1050

# Horizon-day weights of the training loss (days 1..7), target loss weights.
DAY_WEIGHTS = (1.0, 1.0, 1.3, 1.5, 1.2, 1.2, 1.2)
TARGET_WEIGHTS = {"total_active_power": 1.0, "not_use_power": 0.7}

# History thresholds in rows.
MIN_FORECAST_ROWS = 672
MIN_STL_ROWS = 1344
MIN_TRAIN_ROWS = 1345
MIN_POOLED_ROWS = 576

# Cleaning.
WINSOR_LOW, WINSOR_HIGH = 0.001, 0.999
INFINITE_LOW, INFINITE_HIGH = 0.01, 0.99
SIGMA_CLIP = 3.0
RATIO_EPS = 1e-6
MAPE_FLOOR = 1.0

# Pooled day-ahead model.
POOLED_PAST = 480
POOLED_FUTURE = 96
POOLED_LAGS = (1, 4, 24, 96)
POOLED_ROLLING = (4, 24, 96)
POOLED_FEATURES = (
    "temp", "temp_squared", "humidity", "windSpeed",
    "load_lag1", "load_lag4", "load_lag24", "load_lag96",
    "load_ma4", "load_ma24", "load_ma96",
    "load_std4", "load_std24", "load_std96",
    "is_holiday", "sin_hour", "cos_hour", "sin_wday", "cos_wday", "station_enc",
)

# Feature ranking sample and top-k.
SELECTION_SHARE = 0.3
SELECTION_MIN_ROWS = 1000
SELECTION_SEED = 42
TOP_K = 90

# Settings that a search tries: share of inputs dropped in training, latest days of context used, and
# whether the levels of the load and the calendar count; and what is used without a search.
SEARCH_SPACE = {
    "drop_rate": [0.01, 0.05, 0.1, 0.2, 0.3, 0.5],
    "past_days": [1, 2, 3, 4, 5, 6, 7],
    "levels": [True, False],
    "calendar": [True, False],
}
DEFAULT_SETTINGS = {"drop_rate": 0.05, "past_days": 7, "levels": True, "calendar": True}
MAX_RANDOM_TRIALS = 100

# Rows per block of an ordered series; windows run per (station, block).
BLOCK_ROWS = 1 << 16
