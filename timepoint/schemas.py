"""Column names and Spark types for every input, in storage order, and the keys shared across jobs."""

from collections.abc import Mapping

VEHICLE_POSITIONS = "vehicle_positions"
TRIP_UPDATES = "trip_updates"
SERVICE_ALERTS = "service_alerts"
FEED_TYPES = (VEHICLE_POSITIONS, TRIP_UPDATES, SERVICE_ALERTS)

# Composite keys for a feed's daily partition, a vehicle within a feed, and a run (one trip on one service day).
PARTITION_KEY = ("partition_date", "feed_base64")
VEHICLE_KEY = ("feed_base64", "vehicle_id")
RUN_KEY = ("feed_base64", "start_date", "trip_id")
# Reversed for sort-based aggregations: feed keys share a prefix, so comparing trip IDs first is much faster.
RUN_SORT_KEY = RUN_KEY[::-1]
# Join key for positions and predictions, which come from separate feeds linked only by agency.
AGENCY_RUN_KEY = ("agency_id", "start_date", "trip_id")

_SNAPSHOT_COLUMNS = {
    "feed_url": "string",
    "feed_timestamp": "bigint",
    "entity_id": "string",
}

_TRIP_COLUMNS = {
    "trip_id": "string",
    "route_id": "string",
    "direction_id": "bigint",
    "start_time": "string",
    "start_date": "string",
    "schedule_relationship": "int",
    "vehicle_id": "string",
    "vehicle_label": "string",
}

# Flattened GTFS-Realtime fields stored in the archive files. Timestamps are in epoch seconds.
FEED_COLUMNS = {
    VEHICLE_POSITIONS: {
        **_SNAPSHOT_COLUMNS,
        **_TRIP_COLUMNS,
        "license_plate": "string",
        "latitude": "double",
        "longitude": "double",
        "bearing": "double",
        "odometer": "double",
        "speed": "double",
        "current_stop_sequence": "bigint",
        "stop_id": "string",
        "current_status": "int",
        "timestamp": "bigint",
        "congestion_level": "int",
        "occupancy_status": "int",
        "occupancy_percentage": "bigint",
    },
    TRIP_UPDATES: {
        **_SNAPSHOT_COLUMNS,
        **_TRIP_COLUMNS,
        "trip_timestamp": "bigint",
        "trip_delay": "int",
        "stop_sequence": "bigint",
        "stop_id": "string",
        "arrival_delay": "int",
        "arrival_time": "bigint",
        "arrival_uncertainty": "int",
        "departure_delay": "int",
        "departure_time": "bigint",
        "departure_uncertainty": "int",
        "stop_schedule_relationship": "int",
    },
    SERVICE_ALERTS: {
        **_SNAPSHOT_COLUMNS,
        "cause": "int",
        "effect": "int",
        "severity_level": "int",
        "active_period_start": "bigint",
        "active_period_end": "bigint",
        "header_text": "string",
        "description_text": "string",
        "url": "string",
        "agency_id": "string",
        "route_id": "string",
        "route_type": "int",
        "stop_id": "string",
        "trip_id": "string",
        "trip_route_id": "string",
        "trip_direction_id": "bigint",
    },
}

# The columns of each feed type that hold epoch seconds.
EPOCH_COLUMNS = {
    VEHICLE_POSITIONS: ("feed_timestamp", "timestamp"),
    TRIP_UPDATES: (
        "feed_timestamp",
        "trip_timestamp",
        "arrival_time",
        "departure_time",
    ),
    SERVICE_ALERTS: ("feed_timestamp", "active_period_start", "active_period_end"),
}

# Partition columns encoded in the archive's directory names.
PATH_COLUMNS = {"date": "date", "base64url": "string"}

INVENTORY_COLUMNS = {
    "url": "string",
    "base64url": "string",
    "agency_id": "string",
    "agency_name": "string",
    "system_id": "string",
    "system_name": "string",
    "feed_type": "string",
    "date_min": "date",
    "date_max": "date",
    "total_records": "bigint",
    "total_bytes": "bigint",
}

TABLE_COLUMNS = {
    **{
        feed_type: {**PATH_COLUMNS, **columns}
        for feed_type, columns in FEED_COLUMNS.items()
    },
    "feed_inventory": {"entry_no": "bigint", **INVENTORY_COLUMNS},
    "feed_requests": {
        "request_id": "bigint",
        "selector": "string",
        "feed_type": "string",
        "feed_url": "string",
        "feed_base64": "string",
        "start_date": "date",
        "end_date": "date",
    },
    "local_files": {"file_path": "string", "size_bytes": "bigint"},
    "agency_zones": {"agency_id": "string", "agency_timezone": "string"},
    "stops": {
        "agency_id": "string",
        "stop_id": "string",
        "stop_name": "string",
        "stop_lat": "double",
        "stop_lon": "double",
    },
    "scheduled_trips": {
        "agency_id": "string",
        "trip_id": "string",
        "service_date": "date",
        "route_id": "string",
        "direction_id": "bigint",
        "block_id": "string",
    },
    "stop_times": {
        "agency_id": "string",
        "trip_id": "string",
        "stop_sequence": "bigint",
        "stop_id": "string",
        "arrival_time": "string",
        "departure_time": "string",
    },
}

# GTFS-Realtime enum values for current_status, schedule_relationship and stop_schedule_relationship.
STOPPED_AT = 1
TRIP_ADDED = 1
TRIP_CANCELLED = 3
STOP_SKIPPED = 1


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
