"""Fixed vocabularies and thresholds of the telemetry event schema.

Each value here is part of the event schema and is stated plainly so the
jobs and their tests read the same numbers.
"""

from __future__ import annotations

# event_type spellings accepted for each event family (trimmed, case kept).
FAMILY_SPELLINGS: dict[str, tuple[str, ...]] = {
    "environmental": ("environmental", "sensor.telemetry"),
    "equipment": ("equipment", "equipment_telemetry", "equipment.telemetry"),
    "crop_lifecycle": ("CropLifecycleEvent", "crop_lifecycle", "crop.batch.lifecycle"),
    "crop_telemetry": ("crop", "CropTelemetryEvent"),
    "irrigation": ("irrigation.telemetry", "IrrigationTelemetryEvent"),
    "lighting": ("lighting.telemetry", "LightingTelemetryEvent"),
    "maintenance": ("maintenance.event", "maintenance", "maintenance.activity", "MaintenanceEvent"),
    "facility": ("FacilityEvent", "facility"),
    "auxiliary": ("platform.system", "alert.critical", "hardware.metrics"),
}

CROP_TELEMETRY_TYPES = FAMILY_SPELLINGS["crop_telemetry"]
CROP_LIFECYCLE_TYPES = FAMILY_SPELLINGS["crop_lifecycle"]
CROP_EVENT_TYPES = CROP_LIFECYCLE_TYPES + CROP_TELEMETRY_TYPES
IRRIGATION_TYPES = FAMILY_SPELLINGS["irrigation"]

# Text that stands for a missing value (compared trimmed and upper-cased).
MISSING_TOKENS = ("", "N/A", "UNKNOWN")

# Known misspellings of enum values and their repair.
STATUS_REPAIRS = {"ONLNE": "ONLINE", "WARNIN": "WARNING"}
MAINTENANCE_TYPE_REPAIRS = {"PREVENTATIVE": "PREVENTIVE"}

OPERATING_STATUSES = ("ONLINE", "DEGRADED", "WARNING", "ERROR", "OFFLINE")
SENSOR_STATUSES = ("HEALTHY", "WARNING", "FAILED")
LIFECYCLE_STAGES = ("GERMINATION", "SEEDLING", "VEGETATIVE", "MATURE", "HARVESTED")
MAINTENANCE_STATUSES = ("OPEN", "ASSIGNED", "SCHEDULED", "IN_PROGRESS", "COMPLETED", "CANCELLED")
ALERT_SEVERITIES = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
PLATFORM_SEVERITIES = ("INFO", "WARNING", "ERROR", "CRITICAL")
NOTIFICATION_CHANNELS = ("EMAIL", "TEAMS", "SMS", "WEBHOOK")
PUMP_STATUSES = ("RUNNING", "IDLE", "FAULTY")
ENVIRONMENTS = ("DEV", "TEST", "PROD")

# The ten equipment types, in the order of the load-profile table.
EQUIPMENT_TYPES = (
    "water_pump", "nutrient_pump", "hvac", "ventilation_fan", "led_panel",
    "co2_injector", "ro_system", "plc_controller", "ups_system", "edge_gateway",
)
PUMP_TYPES = ("water_pump", "nutrient_pump")

# Environmental sensor types: canonical unit, operating range, warning
# margin share, safe band (None where there is none) and plausible range.
SENSOR_TYPES = (
    "water_ph", "dissolved_oxygen", "electrical_conductivity",
    "air_temperature", "humidity", "co2", "light_intensity",
)
CANONICAL_UNITS = {
    "water_ph": "pH", "dissolved_oxygen": "mg/L", "electrical_conductivity": "mS/cm",
    "air_temperature": "°C", "humidity": "%", "co2": "ppm", "light_intensity": "lux",
}
OPERATING_RANGES = {
    "water_ph": (5.8, 6.5), "dissolved_oxygen": (6.0, 10.0),
    "electrical_conductivity": (1.8, 3.2), "air_temperature": (20.0, 28.0),
    "humidity": (55.0, 75.0), "co2": (600.0, 1200.0), "light_intensity": (20000.0, 45000.0),
}
WARNING_MARGINS = {
    "water_ph": 0.08, "dissolved_oxygen": 0.12, "electrical_conductivity": 0.10,
    "air_temperature": 0.15, "humidity": 0.15, "co2": 0.20, "light_intensity": 0.25,
}
SAFE_BANDS = {
    "water_ph": (5.5, 6.5), "dissolved_oxygen": (6.0, 10.0),
    "electrical_conductivity": (1.2, 2.4), "air_temperature": (18.0, 28.0),
    "humidity": (60.0, 80.0), "co2": (600.0, 1500.0), "light_intensity": None,
}
PLAUSIBLE_RANGES = {
    "water_ph": (0.0, 14.0), "dissolved_oxygen": (0.0, 30.0),
    "electrical_conductivity": (0.0, 10.0), "air_temperature": (10.0, 50.0),
    "humidity": (10.0, 100.0), "co2": (300.0, 2500.0), "light_intensity": (0.0, 100000.0),
}
# Sensor types whose readings enter the environmental stability KPI (no co2).
STABILITY_TYPES = (
    "water_ph", "dissolved_oxygen", "electrical_conductivity",
    "air_temperature", "humidity", "light_intensity",
)

# Unit conversions: reported unit -> (canonical unit, scale, offset), so
# canonical = (value + offset) * scale.
UNIT_CONVERSIONS = {
    "°F": ("°C", 5.0 / 9.0, -32.0),
    "uS/cm": ("mS/cm", 1.0 / 1000.0, 0.0),
    "klux": ("lux", 1000.0, 0.0),
}

# Payload keys of the nested envelope renamed to their flat names.
PAYLOAD_RENAMES = {
    "temperature_celsius": "operating_temperature_c",
    "vibration_mm_s": "vibration_vps",
    "maintenance_id": "work_order_id",
    "technician": "assigned_technician",
    "notes": "technician_notes",
    "event_timestamp": "timestamp",
}

# Top-level keys of the nested envelope.
ENVELOPE_KEYS = (
    "event_id", "event_type", "schema_version", "facility_id", "zone_id",
    "correlation_id", "producer_id", "environment",
)

# Wide multi-sensor payload keys and the sensor type each one measures.
WIDE_SENSOR_KEYS = {
    "water_ph": "water_ph",
    "electrical_conductivity": "electrical_conductivity",
    "dissolved_oxygen_ppm": "dissolved_oxygen",
    "ambient_temp_celsius": "air_temperature",
    "humidity_percentage": "humidity",
    "light_intensity_lux": "light_intensity",
    "nutrient_solution_temperature_celsius": "nutrient_temperature",
}

# The 66 keys of the unified flat record, in record order.
MASTER_KEYS = (
    "event_id", "event_type", "facility_id", "zone_id", "equipment_id", "equipment_type",
    "operating_status", "health", "current_load", "failure_probability", "runtime_hours",
    "vibration_vps", "operating_temperature_c", "power_consumption_kw", "sensor_type",
    "sensor_value", "unit", "sensor_status", "weather", "is_daytime", "crop_batch_id",
    "crop_type", "lifecycle_stage", "age_days", "health_score", "growth_rate",
    "biomass_grams", "water_consumption_liters", "nutrient_consumption_grams",
    "environmental_stress_index", "ambient_temperature_celsius", "ambient_humidity_percent",
    "irrigation_active", "flow_rate_liters_per_minute", "pressure_kpa",
    "irrigation_duration_seconds", "water_delivered_liters",
    "nutrient_solution_delivered_liters", "lighting_enabled", "lighting_intensity_percent",
    "photoperiod_hours", "daily_light_integral", "maintenance_type", "maintenance_status",
    "technician_notes", "health_restored", "overall_health", "active_critical_alerts",
    "power_draw_kw", "water_circulation_lph", "facility_name", "region", "city", "latitude",
    "longitude", "elevation_m", "climate_zone", "water_source", "power_grid_redundancy",
    "max_zone_capacity", "manufacturer", "model_number", "operator_contact", "operator_phone",
    "timestamp", "schema_version",
)

# Keys whose values are numeric in the event schema, checked for text numbers.
NUMERIC_KEYS = (
    "health", "current_load", "failure_probability", "runtime_hours", "vibration_vps",
    "operating_temperature_c", "power_consumption_kw", "sensor_value", "age_days",
    "health_score", "flow_rate_liters_per_minute", "pressure_kpa", "lighting_intensity_percent",
)

# Local farm time is UTC+8.
LOCAL_OFFSET_HOURS = 8

# Default instant at which point-in-time KPIs are evaluated.
DEFAULT_AS_OF = "2026-05-18 00:00:00"
