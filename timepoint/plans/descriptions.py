"""Descriptions of the published columns, shown to SQL users by DESCRIBE."""

_UNFILLED_NOTE = "Null here; completed_vehicle_locations fills it."

_COMMON_DESCRIPTIONS = {
    "partition_date": "Day under which the snapshot was archived; it may be a day or two after it was fetched.",
    "feed_base64": "Key of the feed: its URL in unpadded URL-safe base64.",
    "feed_url": "Address from which the feed was fetched.",
    "feed_timestamp": "When the snapshot was fetched. 1970-01-01 means that the feed sent 0.",
    "entity_id": "Id of the entity within its snapshot.",
    "_uuid": "Id of the row, made from its place in the archive. It differs even between identical rows.",
    "trip_id": "The agency's id of the trip. It recurs on other days and in other agencies.",
    "route_id": "The agency's id of the route.",
    "direction_id": "Direction of travel along the route: 0 or 1.",
    "start_time": "Timetabled start of the trip as HH:MM:SS; the hours may pass 23.",
    "start_date": "Service day of the trip, normally as YYYYMMDD.",
    "schedule_relationship": "The trip against the timetable: 0 scheduled, 1 added, 2 unscheduled, 3 cancelled.",
    "vehicle_id": "The agency's id of the vehicle, exactly as sent.",
    "vehicle_label": "Name of the vehicle that riders see.",
    "stop_id": "The agency's id of the stop concerned.",
    "license_plate": "Number plate of the vehicle.",
    "latitude": "WGS-84 degrees north, valid from -90 to 90.",
    "longitude": "WGS-84 degrees east, valid from -180 to 180.",
    "bearing": "Direction in which the vehicle faces, in degrees clockwise from north.",
    "odometer": "Distance on the vehicle's counter, in metres.",
    "speed": "Speed at the moment of the reading, in metres per second.",
    "current_stop_sequence": "Place in the trip of the stop being approached or served. It rises, not always by 1.",
    "current_status": "Where the vehicle is relative to the stop: 0 incoming at, 1 stopped at, 2 in transit to.",
    "vehicle_timestamp": "When the vehicle took the reading, by its own clock.",
    "congestion_level": "Traffic around the vehicle: 0 unknown, then 1 smooth to 4 severe.",
    "occupancy_status": "How full the vehicle is: 0 empty to 5 full, 6 not taking passengers.",
    "occupancy_percentage": "Load as a percentage of the vehicle's capacity; it may pass 100.",
    "trip_timestamp": "When the trip's progress was last measured.",
    "trip_delay": "The trip's delay when last measured, in seconds; positive is late.",
    "stop_sequence": "Place of the predicted stop in the trip's timetable.",
    "arrival_delay": "Predicted delay on reaching the stop, in seconds; positive is late.",
    "arrival_time": "Predicted instant of reaching the stop.",
    "arrival_uncertainty": "Expected error of the arrival prediction, in seconds.",
    "departure_delay": "Predicted delay on leaving the stop, in seconds; positive is late.",
    "departure_time": "Predicted instant of leaving the stop.",
    "departure_uncertainty": "Expected error of the departure prediction, in seconds.",
    "stop_schedule_relationship": "The stop against the timetable: 0 scheduled, 1 skipped, 2 no data.",
    "cause": "Why service is disrupted: 1 unknown, 2 other, 3 technical, 4 strike, 5 demonstration, 6 holiday, "
    "7 accident, 8 weather, 9 maintenance, 10 construction, 11 police, 12 medical.",
    "effect": "What the disruption does to service, as a GTFS-Realtime code from 1 to 11.",
    "severity_level": "How serious the alert is: 1 unknown, 2 information, 3 warning, 4 severe.",
    "active_period_start": "When the alert begins to apply; null if it already does.",
    "active_period_end": "When the alert ceases to apply; null if that is open.",
    "header_text": "Headline of the alert.",
    "description_text": "Full text of the alert, which may hold markup.",
    "url": "Web page with more about the alert.",
    "agency_id": "Agency that the alert concerns, by the publisher's own code and not the inventory's.",
    "route_type": "GTFS code of the mode of transport that the alert concerns.",
    "trip_route_id": "Route of the trip that the alert concerns.",
    "trip_direction_id": "Direction of the trip that the alert concerns: 0 or 1.",
    "date": "UTC day on which the snapshots were fetched.",
    "hour": "Start of the UTC hour in which the snapshots were fetched.",
    "total_records": "Number of position rows, duplicates included.",
    "updates_per_hour": "Number of position rows in the hour, duplicates included.",
    "unique_vehicles": "Number of different vehicle ids.",
    "unique_routes": "Number of different route ids.",
    "unique_trips": "Number of different trip ids.",
    "trips_served": "Number of different trip ids that the vehicle reported.",
    "first_update": "When the earliest of the snapshots was fetched.",
    "last_update": "When the latest of the snapshots was fetched.",
    "avg_speed_mps": "Mean of the speeds above 0, in metres per second; null if there are none.",
    "max_speed_mps": "Greatest reported speed, in metres per second.",
    "records_with_speed": "Number of position rows with a speed above 0.",
    "min_lat": "Southern edge of the reported positions, in degrees.",
    "max_lat": "Northern edge of the reported positions, in degrees.",
    "min_lon": "Western edge of the reported positions, in degrees.",
    "max_lon": "Eastern edge of the reported positions, in degrees.",
}

_LOCATION_DESCRIPTIONS = {
    "location_ping_id": "Id of the ping; the _uuid of its staged position.",
    "service_date": "New York date four hours after the reading, so that the day turns at 20:00.",
    "event_timestamp": "When the vehicle took the reading, by its own clock.",
    "trip_id_performed": "Trip that the vehicle said it was on.",
    "trip_id_scheduled": f"Timetabled trip that the vehicle was performing. {_UNFILLED_NOTE}",
    "trip_stop_sequence": "Place in the trip of the stop being approached or served, as the feed numbers it.",
    "scheduled_stop_sequence": f"Place of the stop in the trip's timetable. {_UNFILLED_NOTE}",
    "device_id": "Device that took the reading. Always null, since feeds don't name it.",
    "pattern_id": f"Id shared by trips with the same path of stops. {_UNFILLED_NOTE}",
    "gps_quality": f"Excellent, Good or Poor. {_UNFILLED_NOTE}",
    "heading": _COMMON_DESCRIPTIONS["bearing"],
    "schedule_deviation": f"Seconds behind the timetable; negative is early. {_UNFILLED_NOTE}",
    "headway_deviation": f"Seconds by which the gap to the vehicle ahead exceeds the planned one. {_UNFILLED_NOTE}",
    "trip_type": f"In service, or a kind of empty running such as Deadhead or Layover. {_UNFILLED_NOTE}",
    "schedule_relationship": f"The stop against the timetable: Scheduled, Skipped, Added or Missing. {_UNFILLED_NOTE}",
    "_row_num": "Place of the ping, from 1 and by id, among those with the same instant and vehicle.",
    "is_valid": "Whether the fact table keeps this ping.",
    "first_instance": "Whether this is the first ping of its instant and vehicle.",
    "has_dups": "Whether any other ping has the same instant and vehicle.",
}


def column_descriptions(columns: list[str]) -> dict[str, str]:
    """Map each of a model's columns to its description."""
    descriptions = (
        _COMMON_DESCRIPTIONS | _LOCATION_DESCRIPTIONS
        if "location_ping_id" in columns
        else _COMMON_DESCRIPTIONS
    )
    return {name: descriptions[name] for name in columns}
