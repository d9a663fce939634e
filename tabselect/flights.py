"""Schema, label, keys and standard feature sets for the flight exports."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

LABEL = "cancelled"
FLIGHT_KEY = "row_id"
EXAMPLE_KEY = "example_id"
MESSAGE_KEY = "message_id"

# Key columns that identify a model and a model run in the prediction log.
MODEL = ("feature_set", "classifier")
RUN = (*MODEL, "run_no")

# Export columns, in file order. The first and last have blank headers.
_EXPORT_FIELDS = {
    "_c0": IntegerType,
    "flight_date": DateType,
    "airline": StringType,
    "origin": StringType,
    "dest": StringType,
    "cancelled": BooleanType,
    "diverted": BooleanType,
    "crs_dep_time": IntegerType,
    "dep_time": DoubleType,
    "dep_delay_minutes": DoubleType,
    "dep_delay": DoubleType,
    "arr_time": DoubleType,
    "arr_delay_minutes": DoubleType,
    "air_time": DoubleType,
    "crs_elapsed_time": DoubleType,
    "actual_elapsed_time": DoubleType,
    "distance": DoubleType,
    "flight_year": IntegerType,
    "flight_quarter": IntegerType,
    "flight_month": IntegerType,
    "day_of_month": IntegerType,
    "marketing_airline_network": StringType,
    "operated_or_branded_code_share_partners": StringType,
    "dot_id_marketing_airline": IntegerType,
    "iata_code_marketing_airline": StringType,
    "flight_number_marketing_airline": IntegerType,
    "operating_airline": StringType,
    "dot_id_operating_airline": IntegerType,
    "iata_code_operating_airline": StringType,
    "tail_number": StringType,
    "flight_number_operating_airline": IntegerType,
    "origin_airport_id": IntegerType,
    "origin_airport_seq_id": IntegerType,
    "origin_city_market_id": IntegerType,
    "origin_city_name": StringType,
    "origin_state": StringType,
    "origin_state_fips": IntegerType,
    "origin_state_name": StringType,
    "origin_wac": IntegerType,
    "dest_airport_id": IntegerType,
    "dest_airport_seq_id": IntegerType,
    "dest_city_market_id": IntegerType,
    "dest_city_name": StringType,
    "dest_state": StringType,
    "dest_state_fips": IntegerType,
    "dest_state_name": StringType,
    "dest_wac": IntegerType,
    "dep_del15": DoubleType,
    "departure_delay_groups": DoubleType,
    "dep_time_blk": StringType,
    "taxi_out": DoubleType,
    "wheels_off": DoubleType,
    "wheels_on": DoubleType,
    "taxi_in": DoubleType,
    "crs_arr_time": IntegerType,
    "arr_delay": DoubleType,
    "arr_del15": DoubleType,
    "arrival_delay_groups": DoubleType,
    "arr_time_blk": StringType,
    "distance_group": IntegerType,
    "div_airport_landings": DoubleType,
    "_c61": StringType,
}
EXPORT_SCHEMA = StructType(
    [StructField(name, data_type()) for name, data_type in _EXPORT_FIELDS.items()]
)

# The fixed feature set chosen by the chi-square test on the 2020 flights, in output order.
CHI_SQUARE_FEATURES = (
    "airline_index",
    "origin_index",
    "dest_index",
    "marketing_airline_network_index",
    "operated_or_branded_code_share_partners_index",
    "iata_code_marketing_airline_index",
    "operating_airline_index",
    "iata_code_operating_airline_index",
    "tail_number_index",
    "origin_city_name_index",
    "origin_state_index",
    "origin_state_name_index",
    "dest_city_name_index",
    "dest_state_index",
    "dest_state_name_index",
    "dep_time_blk_index",
    "arr_time_blk_index",
    "crs_dep_time",
    "dep_time",
    "dep_delay_minutes",
    "dep_delay",
    "arr_time",
    "arr_delay_minutes",
    "air_time",
    "crs_elapsed_time",
    "actual_elapsed_time",
    "distance",
    "flight_quarter",
    "flight_month",
    "day_of_month",
)

# The fixed feature set chosen by correlation with the label on the 2020 flights, in output order.
CORRELATION_FEATURES = (
    "arr_time",
    "wheels_on",
    "wheels_off",
    "dep_time",
    "actual_elapsed_time",
    "taxi_out",
    "air_time",
    "taxi_in",
    "tail_number_index",
    "flight_month",
    "flight_quarter",
    "arrival_delay_groups",
    "arr_del15",
    "dep_del15",
    "departure_delay_groups",
    "day_of_month",
    "arr_delay_minutes",
    "dep_delay_minutes",
    "div_airport_landings",
    "dot_id_operating_airline",
    "arr_delay",
    "dot_id_marketing_airline",
    "operated_or_branded_code_share_partners_index",
    "arr_time_blk_index",
    "dep_time_blk_index",
    "dep_delay",
    "crs_arr_time",
    "distance",
    "distance_group",
)

# Schedule features known before departure. Unlike actual times, these cannot leak the label.
PRE_DEPARTURE_FEATURES = (
    "airline_index",
    "origin_index",
    "dest_index",
    "flight_month",
    "day_of_month",
    "crs_dep_time",
    "crs_arr_time",
    "crs_elapsed_time",
    "distance",
)

FEATURE_SETS = {
    "chi_square": CHI_SQUARE_FEATURES,
    "correlation": CORRELATION_FEATURES,
    "pre_departure": PRE_DEPARTURE_FEATURES,
}
