"""Independent DuckDB SQL for cross-checking jobs.

Each constant states the answer of the job of the same name over the
tables registered as views under their own names.
"""

FIRST_EQUIPMENT_COPY = """
ev AS (
  SELECT * FROM equipment_readings
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
)"""

EQUIPMENT_AVERAGES_SQL = f"""
WITH {FIRST_EQUIPMENT_COPY}
SELECT CASE WHEN lower(trim(equipment_type)) IN ('', 'n/a', 'unknown') THEN NULL
            ELSE lower(trim(equipment_type)) END AS equipment_type,
       count(*)::BIGINT AS events,
       avg(health) AS avg_health,
       avg(operating_temperature_c) AS avg_temperature_c
FROM ev
GROUP BY 1
"""

STATUS_DISTRIBUTION_SQL = f"""
WITH {FIRST_EQUIPMENT_COPY},
s AS (
  SELECT CASE upper(trim(operating_status)) WHEN 'ONLNE' THEN 'ONLINE' WHEN 'WARNIN' THEN 'WARNING'
         ELSE upper(trim(operating_status)) END AS st
  FROM ev
),
b AS (
  SELECT CASE WHEN st IN ('ONLINE', 'DEGRADED', 'WARNING', 'ERROR', 'OFFLINE') THEN st ELSE 'OTHER' END AS operating_status
  FROM s
),
k(operating_status) AS (VALUES ('ONLINE'), ('DEGRADED'), ('WARNING'), ('ERROR'), ('OFFLINE'), ('OTHER')),
c AS (SELECT operating_status, count(*) AS n FROM b GROUP BY 1)
SELECT k.operating_status,
       coalesce(c.n, 0)::BIGINT AS events,
       CASE WHEN sum(coalesce(c.n, 0)) OVER () > 0
            THEN 100.0 * coalesce(c.n, 0) / sum(coalesce(c.n, 0)) OVER () END AS pct
FROM k LEFT JOIN c USING (operating_status)
"""

HIGH_RISK_EQUIPMENT_SQL = f"""
WITH {FIRST_EQUIPMENT_COPY}
SELECT row_number() OVER (ORDER BY failure_probability DESC, event_id)::BIGINT AS rank,
       event_id, equipment_id, equipment_type, failure_probability, health, "timestamp"
FROM ev
WHERE failure_probability >= 0.35
"""

LATEST_STATE_SQL = f"""
WITH {FIRST_EQUIPMENT_COPY},
s AS (
  SELECT *, CASE upper(trim(operating_status)) WHEN 'ONLNE' THEN 'ONLINE' WHEN 'WARNIN' THEN 'WARNING'
            ELSE upper(trim(operating_status)) END AS st
  FROM ev WHERE equipment_id IS NOT NULL
)
SELECT equipment_id, event_id, st AS operating_status, health, current_load, failure_probability, "timestamp"
FROM s
QUALIFY row_number() OVER (PARTITION BY equipment_id ORDER BY "timestamp" DESC, event_id DESC) = 1
"""

STATE_DURATIONS_SQL = f"""
WITH {FIRST_EQUIPMENT_COPY},
s AS (
  SELECT event_id, equipment_id, "timestamp",
         CASE upper(trim(operating_status)) WHEN 'ONLNE' THEN 'ONLINE' WHEN 'WARNIN' THEN 'WARNING'
         ELSE upper(trim(operating_status)) END AS operating_status,
         lead("timestamp") OVER (PARTITION BY equipment_id ORDER BY "timestamp", event_id) AS nxt
  FROM ev WHERE equipment_id IS NOT NULL
)
SELECT event_id, equipment_id, operating_status,
       CASE WHEN nxt IS NULL THEN 0.0
            ELSE least(7200.0, (epoch_us(nxt) - epoch_us("timestamp")) / 1e6) END AS hold_seconds
FROM s
"""

PUMP_FAILURE_RATE_SQL = f"""
WITH {FIRST_EQUIPMENT_COPY},
p AS (
  SELECT upper(trim(facility_id)) AS facility_id,
         CASE upper(trim(operating_status)) WHEN 'ONLNE' THEN 'ONLINE' WHEN 'WARNIN' THEN 'WARNING'
         ELSE upper(trim(operating_status)) END AS st
  FROM ev WHERE lower(trim(equipment_type)) IN ('water_pump', 'nutrient_pump')
),
g AS (SELECT facility_id, 100.0 * count(*) FILTER (WHERE st = 'ERROR') / count(*) AS value FROM p GROUP BY 1)
SELECT facility_id, value, 1.0 AS target, value < 1 AS meets_target FROM g
"""

ORPHAN_READINGS_SQL = f"""
WITH {FIRST_EQUIPMENT_COPY}
SELECT event_id, equipment_id, facility_id, "timestamp"
FROM ev
WHERE equipment_id IS NOT NULL
  AND trim(equipment_id) NOT IN (SELECT trim(equipment_id) FROM assets WHERE equipment_id IS NOT NULL)
"""

ALERT_SUMMARY_SQL = """
SELECT upper(trim(severity)) AS severity, alert_type,
       count(*)::BIGINT AS alerts,
       count(true_positive)::BIGINT AS labelled,
       count(*) FILTER (WHERE true_positive)::BIGINT AS true_positives,
       CASE WHEN count(true_positive) > 0
            THEN 100.0 * count(*) FILTER (WHERE true_positive) / count(true_positive) END AS tp_rate_pct
FROM alerts
GROUP BY 1, 2
"""

LIGHTING_SUMMARY_SQL = """
WITH ev AS (
  SELECT * FROM lighting_readings
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
)
SELECT upper(trim(facility_id)) AS facility_id,
       count(*)::BIGINT AS readings,
       count(*) FILTER (WHERE lighting_enabled)::BIGINT AS enabled_readings,
       avg(lighting_intensity_percent) AS mean_intensity, min(lighting_intensity_percent) AS min_intensity,
       max(lighting_intensity_percent) AS max_intensity,
       avg(photoperiod_hours) AS mean_photoperiod, min(photoperiod_hours) AS min_photoperiod,
       max(photoperiod_hours) AS max_photoperiod,
       avg(daily_light_integral) AS mean_dli, min(daily_light_integral) AS min_dli,
       max(daily_light_integral) AS max_dli
FROM ev
GROUP BY 1
"""

RUNNING_TOTALS_SQL = """
WITH ev AS (
  SELECT * FROM crop_readings
  WHERE event_type IN ('crop', 'CropTelemetryEvent') AND crop_batch_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
)
SELECT event_id, crop_batch_id, "timestamp",
       sum(coalesce(water_consumption_liters, 0.0)) OVER (
         PARTITION BY crop_batch_id ORDER BY "timestamp", event_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_water_liters
FROM ev
"""

STATUS = """CASE upper(trim(operating_status)) WHEN 'ONLNE' THEN 'ONLINE' WHEN 'WARNIN' THEN 'WARNING'
         ELSE upper(trim(operating_status)) END"""

ASSET_EVENTS = f"""
ae AS (
  SELECT *, {STATUS} AS st,
         lead("timestamp") OVER (PARTITION BY equipment_id ORDER BY "timestamp", event_id) AS nxt,
         lag({STATUS}) OVER (PARTITION BY equipment_id ORDER BY "timestamp", event_id) AS prev_st,
         lag(power_consumption_kw) OVER (PARTITION BY equipment_id ORDER BY "timestamp", event_id) AS prev_power,
         row_number() OVER (PARTITION BY equipment_id ORDER BY "timestamp", event_id) AS rn
  FROM ev WHERE equipment_id IS NOT NULL
),
held AS (
  SELECT *, CASE WHEN nxt IS NULL THEN 0.0 ELSE least(7200.0, (epoch_us(nxt) - epoch_us("timestamp")) / 1e6) END AS hold
  FROM ae
)"""

ENERGY_CONSUMPTION_SQL = f"""
WITH {FIRST_EQUIPMENT_COPY}, {ASSET_EVENTS},
parts AS (
  SELECT upper(trim(facility_id)) AS facility_id, timezone('UTC', "timestamp") AS t0,
         timezone('UTC', "timestamp") + to_microseconds(CAST(hold * 1e6 AS BIGINT)) AS t1,
         coalesce(power_consumption_kw, 0.0) AS p
  FROM held
),
split AS (
  SELECT facility_id, CAST(date_trunc('month', t0) AS DATE) AS month,
         p * (epoch_us(least(t1, date_trunc('month', t0) + INTERVAL 1 MONTH)) - epoch_us(t0)) / 3.6e9 AS kwh
  FROM parts
  UNION ALL
  SELECT facility_id, CAST(date_trunc('month', t0) + INTERVAL 1 MONTH AS DATE),
         p * (epoch_us(t1) - epoch_us(date_trunc('month', t0) + INTERVAL 1 MONTH)) / 3.6e9
  FROM parts WHERE t1 > date_trunc('month', t0) + INTERVAL 1 MONTH
)
SELECT facility_id, month, sum(kwh) AS energy_kwh FROM split GROUP BY 1, 2
"""

EQUIPMENT_AVAILABILITY_SQL = f"""
WITH {FIRST_EQUIPMENT_COPY}, {ASSET_EVENTS},
g AS (
  SELECT upper(trim(facility_id)) AS facility_id,
         sum(CASE WHEN st IN ('ONLINE', 'DEGRADED', 'WARNING') THEN hold ELSE 0 END) AS up,
         sum(CASE WHEN st IN ('ERROR', 'OFFLINE') THEN hold ELSE 0 END) AS down
  FROM held GROUP BY 1
)
SELECT facility_id, CASE WHEN up + down > 0 THEN 100.0 * up / (up + down) END AS value, 99.0 AS target,
       CASE WHEN up + down > 0 THEN 100.0 * up / (up + down) >= 99 END AS meets_target
FROM g
"""

STATE_TRANSITIONS_SQL = f"""
WITH {FIRST_EQUIPMENT_COPY}, {ASSET_EVENTS}
SELECT event_id, equipment_id, CASE WHEN rn = 1 THEN NULL ELSE prev_st END AS previous_status,
       st AS operating_status, "timestamp"
FROM ae WHERE rn = 1 OR prev_st IS DISTINCT FROM st
"""

DETECT_STARTUPS_SQL = f"""
WITH {FIRST_EQUIPMENT_COPY}, {ASSET_EVENTS}
SELECT event_id, equipment_id, prev_st AS previous_status, power_consumption_kw, prev_power AS previous_power_kw,
       "timestamp"
FROM ae WHERE st = 'ONLINE' AND prev_st IN ('DEGRADED', 'WARNING', 'ERROR', 'OFFLINE')
"""

SERVICES = """
svc AS (
  SELECT equipment_id, "timestamp" AS service_ts FROM work_orders
  WHERE upper(trim(maintenance_status)) = 'COMPLETED' AND equipment_id IS NOT NULL
),
seg AS (
  SELECT ev.*, {status} AS st,
         (SELECT count(*) FROM svc WHERE svc.equipment_id = ev.equipment_id AND svc.service_ts < ev."timestamp") AS segment
  FROM ev WHERE equipment_id IS NOT NULL
)""".replace("{status}", STATUS)

LATCH_ERRORS_SQL = f"""
WITH {FIRST_EQUIPMENT_COPY}, {SERVICES}
SELECT event_id, equipment_id, st AS operating_status,
       CASE WHEN count(*) FILTER (WHERE st = 'ERROR') OVER (
                 PARTITION BY equipment_id, segment ORDER BY "timestamp", event_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) > 0 THEN 'ERROR' ELSE st END AS latched_status,
       "timestamp"
FROM seg
"""

MAINTENANCE_DUE_SQL = f"""
WITH {FIRST_EQUIPMENT_COPY}, {SERVICES},
r AS (
  SELECT event_id, equipment_id, health,
         runtime_hours - first_value(runtime_hours) OVER (
           PARTITION BY equipment_id, segment ORDER BY "timestamp", event_id) AS rss
  FROM seg
)
SELECT event_id, equipment_id, rss AS runtime_since_service,
       (coalesce(health <= 40, false) OR coalesce(rss >= 500, false)) AS due,
       CASE WHEN coalesce(health <= 40, false) AND coalesce(rss >= 500, false) THEN 'both'
            WHEN coalesce(health <= 40, false) THEN 'low_health'
            WHEN coalesce(rss >= 500, false) THEN 'runtime' END AS reason
FROM r
"""

IRRIGATION_EPISODES_SQL = """
WITH ev AS (
  SELECT event_id, upper(trim(facility_id)) AS facility_id, upper(trim(zone_id)) AS zone_id, "timestamp",
         coalesce(irrigation_active, false) AS active, water_delivered_liters
  FROM irrigation_readings
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
),
z AS (
  SELECT *, lag(active) OVER (PARTITION BY facility_id, zone_id ORDER BY "timestamp", event_id) AS prev_active
  FROM ev WHERE facility_id IS NOT NULL AND zone_id IS NOT NULL
),
m AS (
  SELECT *, sum(CASE WHEN active AND NOT coalesce(prev_active, false) THEN 1 ELSE 0 END) OVER (
              PARTITION BY facility_id, zone_id ORDER BY "timestamp", event_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM z
)
SELECT facility_id, zone_id,
       min("timestamp") FILTER (WHERE active) AS start_time,
       min("timestamp") FILTER (WHERE NOT active) AS end_time,
       count(*) FILTER (WHERE active)::BIGINT AS readings,
       max(water_delivered_liters) FILTER (WHERE active) AS water_liters
FROM m WHERE run > 0
GROUP BY facility_id, zone_id, run
"""

ALERT_INCIDENTS_SQL = """
WITH a AS (
  SELECT entity_id, alert_type, raised_at, alert_id, upper(trim(severity)) AS sev,
         lag(raised_at) OVER (PARTITION BY entity_id, alert_type ORDER BY raised_at, alert_id) AS prev
  FROM alerts
),
b AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(raised_at) - epoch_us(prev) > 600e6 THEN 1 ELSE 0 END) OVER (
              PARTITION BY entity_id, alert_type ORDER BY raised_at, alert_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS inc
  FROM a
)
SELECT entity_id, alert_type, min(raised_at) AS incident_start, max(raised_at) AS incident_end,
       count(*)::BIGINT AS alerts,
       CASE max(CASE sev WHEN 'LOW' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'HIGH' THEN 3 WHEN 'CRITICAL' THEN 4 END)
            WHEN 1 THEN 'LOW' WHEN 2 THEN 'MEDIUM' WHEN 3 THEN 'HIGH' WHEN 4 THEN 'CRITICAL' END AS max_severity
FROM b GROUP BY entity_id, alert_type, inc
"""

CROP_ASOF_IRRIGATION_SQL = """
WITH l AS (
  SELECT event_id, upper(trim(facility_id)) AS f, upper(trim(zone_id)) AS z, "timestamp" AS t
  FROM crop_readings WHERE event_type IN ('crop', 'CropTelemetryEvent')
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
),
r AS (
  SELECT event_id, upper(trim(facility_id)) AS f, upper(trim(zone_id)) AS z, "timestamp" AS t,
         irrigation_active, flow_rate_liters_per_minute, water_delivered_liters
  FROM irrigation_readings
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
),
m AS (
  SELECT l.event_id, r.event_id AS irrigation_event_id, r.t AS irrigation_timestamp, r.irrigation_active,
         r.flow_rate_liters_per_minute, r.water_delivered_liters,
         row_number() OVER (PARTITION BY l.event_id ORDER BY r.t DESC, r.event_id DESC) AS k
  FROM l JOIN r ON l.f = r.f AND l.z = r.z AND r.t <= l.t AND r.t >= l.t - INTERVAL 6 HOUR
)
SELECT l.event_id, m.irrigation_event_id, m.irrigation_timestamp, m.irrigation_active,
       m.flow_rate_liters_per_minute, m.water_delivered_liters
FROM l LEFT JOIN m ON l.event_id = m.event_id AND m.k = 1
"""

FACILITY_SNAPSHOT_SQL = """
WITH last AS (
  SELECT * FROM equipment_readings
  WHERE equipment_id IN (SELECT equipment_id FROM assets)
  QUALIFY row_number() OVER (PARTITION BY equipment_id ORDER BY "timestamp" DESC, event_id DESC) = 1
),
s AS (
  SELECT upper(trim(facility_id)) AS facility_id, health, power_consumption_kw,
         CASE upper(trim(operating_status)) WHEN 'ONLNE' THEN 'ONLINE' WHEN 'WARNIN' THEN 'WARNING'
         ELSE upper(trim(operating_status)) END AS st
  FROM last
),
g AS (
  SELECT facility_id, count(*) AS n, avg(health) AS h, sum(power_consumption_kw) AS p,
         count(*) FILTER (WHERE st IN ('WARNING', 'ERROR')) AS al
  FROM s GROUP BY 1
)
SELECT f.facility_id, coalesce(g.n, 0)::BIGINT AS assets, coalesce(g.h, 100.0) AS avg_health,
       CASE WHEN coalesce(g.h, 100.0) >= 70 THEN 'ONLINE' ELSE 'WARNING' END AS status,
       CASE WHEN g.p > 0 THEN g.p ELSE len(f.zone_ids) * 45.5 END AS power_kw,
       len(f.zone_ids) * 250.0 AS water_lph, coalesce(g.al, 0)::BIGINT AS alerting_assets
FROM farm_sites f LEFT JOIN g USING (facility_id)
"""

WORK_ORDER_BOARD_SQL = """
WITH s AS (
  SELECT * FROM work_orders
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
),
latest AS (
  SELECT *, upper(trim(maintenance_status)) AS st FROM s
  QUALIFY row_number() OVER (PARTITION BY work_order_id, maintenance_cycle ORDER BY "timestamp" DESC, event_id DESC) = 1
)
SELECT upper(trim(facility_id)) AS facility_id,
       count(*) FILTER (WHERE st NOT IN ('COMPLETED', 'CANCELLED'))::BIGINT AS open_orders,
       coalesce(sum(remaining_duration_minutes) FILTER (WHERE st NOT IN ('COMPLETED', 'CANCELLED')), 0)::BIGINT
         AS remaining_minutes,
       avg(least(100.0, 100.0 * (estimated_duration_minutes - remaining_duration_minutes) / estimated_duration_minutes))
         FILTER (WHERE st NOT IN ('COMPLETED', 'CANCELLED') AND estimated_duration_minutes <> 0) AS mean_completion_pct,
       count(*) FILTER (WHERE st = 'COMPLETED')::BIGINT AS completed_orders
FROM latest GROUP BY 1
"""

MEAN_TIME_TO_REPAIR_SQL = """
WITH s AS (
  SELECT *, upper(trim(maintenance_status)) AS st FROM work_orders
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
),
done AS (
  SELECT work_order_id, maintenance_cycle, "timestamp" AS completed_at, upper(trim(facility_id)) AS facility_id
  FROM s WHERE st = 'COMPLETED'
  QUALIFY row_number() OVER (PARTITION BY work_order_id, maintenance_cycle ORDER BY "timestamp", event_id) = 1
),
started AS (
  SELECT work_order_id, maintenance_cycle, min("timestamp") AS started_at FROM s WHERE st = 'IN_PROGRESS'
  GROUP BY 1, 2
),
ep AS (
  SELECT d.facility_id, (epoch_us(d.completed_at) - epoch_us(coalesce(st.started_at, d.completed_at))) / 6e7 AS mins
  FROM done d LEFT JOIN started st USING (work_order_id, maintenance_cycle)
)
SELECT facility_id, avg(mins) AS value, 45.0 AS target, avg(mins) < 45 AS meets_target FROM ep GROUP BY 1
"""

MISSING_REPORTERS_SQL = """
WITH span AS (
  SELECT min(CAST(timezone('UTC', "timestamp") AS DATE)) AS lo, max(CAST(timezone('UTC', "timestamp") AS DATE)) AS hi
  FROM equipment_readings
),
days AS (SELECT CAST(d AS DATE) AS day FROM span, range(span.lo, span.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
reg AS (SELECT equipment_id, timezone('UTC', min(changed_at)) AS since FROM assets GROUP BY 1),
rep AS (
  SELECT DISTINCT equipment_id, CAST(timezone('UTC', "timestamp") AS DATE) AS day
  FROM equipment_readings WHERE equipment_id IS NOT NULL
)
SELECT days.day, reg.equipment_id
FROM reg JOIN days ON reg.since < days.day + INTERVAL 1 DAY
WHERE NOT EXISTS (SELECT 1 FROM rep WHERE rep.equipment_id = reg.equipment_id AND rep.day = days.day)
"""

INCREMENTAL_EQUIPMENT_MERGE_SQL = """
WITH r AS (SELECT *, date_trunc('day', timezone('UTC', ingested_at)) AS w FROM equipment_readings),
span AS (SELECT min(w) AS lo, max(w) AS hi FROM r),
windows AS (SELECT d AS window_start FROM span, range(span.lo, span.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
latest AS (
  SELECT * EXCLUDE (ingested_at) FROM r
  QUALIFY row_number() OVER (PARTITION BY event_id, w ORDER BY ingested_at DESC) = 1
),
cmp AS (
  SELECT w,
         CASE WHEN lag(w) OVER (PARTITION BY event_id ORDER BY w) IS NULL THEN 'inserted'
              WHEN row(event_type, facility_id, zone_id, equipment_id, equipment_type, manufacturer, model_number,
                       operating_status, health, current_load, failure_probability, runtime_hours, vibration_vps,
                       operating_temperature_c, power_consumption_kw, operator_contact, operator_phone, "timestamp",
                       schema_version)
                   IS DISTINCT FROM lag(row(event_type, facility_id, zone_id, equipment_id, equipment_type, manufacturer,
                       model_number, operating_status, health, current_load, failure_probability, runtime_hours,
                       vibration_vps, operating_temperature_c, power_consumption_kw, operator_contact, operator_phone,
                       "timestamp", schema_version)) OVER (PARTITION BY event_id ORDER BY w)
              THEN 'updated' ELSE 'unchanged' END AS action
  FROM latest
)
SELECT window_start, window_start + INTERVAL 1 DAY AS window_end,
       (SELECT count(*) FROM r WHERE r.w = window_start)::BIGINT AS rows_read,
       (SELECT count(*) FROM cmp WHERE cmp.w = window_start AND action = 'inserted')::BIGINT AS rows_inserted,
       (SELECT count(*) FROM cmp WHERE cmp.w = window_start AND action = 'updated')::BIGINT AS rows_updated,
       (SELECT count(*) FROM cmp WHERE cmp.w = window_start AND action = 'unchanged')::BIGINT AS rows_unchanged
FROM windows
"""

SENSOR_FAULTS_SQL = """
WITH ev AS (
  SELECT event_id, upper(trim(facility_id)) AS facility_id, lower(trim(sensor_type)) AS sensor_type, "timestamp",
         sensor_value
  FROM sensor_readings
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
),
o AS (
  SELECT *, last_value(sensor_value IGNORE NULLS) OVER (
              PARTITION BY facility_id, sensor_type ORDER BY "timestamp", event_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled_value,
         CASE WHEN lag(sensor_value) OVER (PARTITION BY facility_id, sensor_type ORDER BY "timestamp", event_id)
                   IS NOT DISTINCT FROM sensor_value
                   AND row_number() OVER (PARTITION BY facility_id, sensor_type ORDER BY "timestamp", event_id) > 1
              THEN 0 ELSE 1 END AS starts
  FROM ev
),
runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY facility_id, sensor_type ORDER BY "timestamp", event_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM o
),
sized AS (SELECT *, count(*) OVER (PARTITION BY facility_id, sensor_type, run) AS len FROM runs)
SELECT event_id, facility_id, sensor_type, filled_value, sensor_value IS NULL AS is_dropout,
       CASE WHEN sensor_value IS NULL THEN 0 ELSE len END::BIGINT AS run_length,
       CASE WHEN sensor_value IS NULL THEN 0 ELSE len END >= 3 AS is_stuck
FROM sized
"""

CROP_STAGE_SUMMARY_SQL = """
WITH ev AS (
  SELECT *, upper(trim(lifecycle_stage)) AS stage FROM crop_readings
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
),
cur AS (
  SELECT crop_batch_id, stage, health_score, age_days FROM ev
  QUALIFY row_number() OVER (PARTITION BY crop_batch_id ORDER BY "timestamp" DESC, event_id DESC) = 1
),
inactive AS (SELECT DISTINCT crop_batch_id FROM ev WHERE is_active = false),
c AS (
  SELECT cur.*, stage <> 'HARVESTED' AND crop_batch_id NOT IN (SELECT crop_batch_id FROM inactive) AS active
  FROM cur
),
stages(lifecycle_stage) AS (VALUES ('GERMINATION'), ('SEEDLING'), ('VEGETATIVE'), ('MATURE'), ('HARVESTED')),
per AS (
  SELECT s.lifecycle_stage, count(c.crop_batch_id)::BIGINT AS batches,
         coalesce(avg(c.health_score), 0.0) AS mean_health, coalesce(avg(c.age_days), 0.0) AS mean_age,
         count(*) FILTER (WHERE c.active)::BIGINT AS active_batches,
         count(*) FILTER (WHERE c.stage = 'HARVESTED')::BIGINT AS harvested_batches
  FROM stages s LEFT JOIN c ON c.stage = s.lifecycle_stage GROUP BY 1
)
SELECT * FROM per
UNION ALL
SELECT 'ALL', count(*)::BIGINT, coalesce(avg(health_score), 0.0), coalesce(avg(age_days), 0.0),
       count(*) FILTER (WHERE active)::BIGINT, count(*) FILTER (WHERE stage = 'HARVESTED')::BIGINT
FROM c
"""

PROCESSING_LATENCY_SQL = f"""
WITH {FIRST_EQUIPMENT_COPY},
d AS (SELECT upper(trim(facility_id)) AS facility_id, (epoch_us(ingested_at) - epoch_us("timestamp")) / 1e6 AS delay FROM ev)
SELECT facility_id, avg(delay) AS value, quantile_cont(delay, 0.95) AS p95_seconds, max(delay) AS max_seconds,
       15.0 AS target, avg(delay) < 15 AS meets_target
FROM d GROUP BY 1
"""

MISSING = "({c} IS NULL OR upper(trim({c})) IN ('', 'N/A', 'UNKNOWN'))"


def _missing(c: str) -> str:
    return MISSING.format(c=c)


EQUIPMENT_RULE_ERRORS_SQL = f"""
WITH {FIRST_EQUIPMENT_COPY},
b AS (
  SELECT *,
    health IS NULL OR health < 0 OR health > 100 AS bh,
    current_load IS NULL OR current_load < 0 OR current_load > 100 AS bl,
    runtime_hours IS NULL OR runtime_hours < 0 AS br,
    failure_probability IS NULL OR failure_probability < 0 OR failure_probability > 1 AS bp,
    power_consumption_kw IS NULL OR power_consumption_kw <= 0 OR power_consumption_kw > 100 AS bw,
    operating_temperature_c IS NULL OR operating_temperature_c <= 0 OR operating_temperature_c > 100 AS bt,
    vibration_vps IS NULL OR vibration_vps <= 0 OR vibration_vps > 20 AS bv
  FROM ev
),
e AS (
  SELECT event_id, list_filter([
    CASE WHEN {_missing('equipment_id')} THEN 'equipment_id_missing' END,
    CASE WHEN {_missing('facility_id')} THEN 'facility_id_missing' END,
    CASE WHEN {_missing('zone_id')} THEN 'zone_id_missing' END,
    CASE WHEN bh THEN 'health_range' END, CASE WHEN bl THEN 'current_load_range' END,
    CASE WHEN br THEN 'runtime_hours_range' END, CASE WHEN bp THEN 'failure_probability_range' END,
    CASE WHEN bw THEN 'power_consumption_kw_range' END, CASE WHEN bt THEN 'operating_temperature_c_range' END,
    CASE WHEN bv THEN 'vibration_vps_range' END,
    CASE WHEN NOT bh AND abs(health - floor(health * 100 + 0.5) / 100) > 1e-9 THEN 'health_precision' END,
    CASE WHEN NOT bl AND abs(current_load - floor(current_load * 100 + 0.5) / 100) > 1e-9 THEN 'current_load_precision' END,
    CASE WHEN NOT br AND abs(runtime_hours - floor(runtime_hours * 100 + 0.5) / 100) > 1e-9 THEN 'runtime_hours_precision' END,
    CASE WHEN NOT bt AND abs(operating_temperature_c - floor(operating_temperature_c * 100 + 0.5) / 100) > 1e-9
         THEN 'operating_temperature_c_precision' END,
    CASE WHEN NOT bv AND abs(vibration_vps - floor(vibration_vps * 1000 + 0.5) / 1000) > 1e-9 THEN 'vibration_vps_precision' END,
    CASE WHEN NOT bp AND abs(failure_probability - floor(failure_probability * 10000 + 0.5) / 10000) > 1e-9
         THEN 'failure_probability_precision' END
  ], lambda x: x IS NOT NULL) AS errors
  FROM b
)
SELECT event_id, errors, len(errors) = 0 AS valid FROM e
"""

DEFECT_RATES_SQL = """
WITH r AS (
  SELECT *, upper(trim(facility_id)) AS f,
         CASE upper(trim(operating_status)) WHEN 'ONLNE' THEN 'ONLINE' WHEN 'WARNIN' THEN 'WARNING'
              ELSE upper(trim(operating_status)) END AS st
  FROM equipment_readings
),
flags AS (
  SELECT f, event_id,
    ({ms} OR {mz} OR {mt}) AS m,
    (facility_id <> upper(trim(facility_id))
      OR (coalesce(operating_status NOT IN ('ONLINE', 'DEGRADED', 'WARNING', 'ERROR', 'OFFLINE'), true)
          AND coalesce(st IN ('ONLINE', 'DEGRADED', 'WARNING', 'ERROR', 'OFFLINE'), false))) AS fm,
    coalesce(health < 0 OR health > 100, false) OR coalesce(current_load < 0 OR current_load > 100, false)
      OR coalesce(runtime_hours < 0, false) OR coalesce(failure_probability < 0 OR failure_probability > 1, false)
      OR coalesce(power_consumption_kw <= 0 OR power_consumption_kw > 100, false)
      OR coalesce(operating_temperature_c <= 0 OR operating_temperature_c > 100, false)
      OR coalesce(vibration_vps <= 0 OR vibration_vps > 20, false) AS o,
    equipment_id IS NOT NULL AND trim(equipment_id) NOT IN (SELECT trim(equipment_id) FROM assets) AS orph
  FROM r
)
SELECT f AS facility_id, count(*)::BIGINT AS rows,
       100.0 * (count(*) - count(DISTINCT event_id)) / count(*) AS duplicate_pct,
       100.0 * count(*) FILTER (WHERE m) / count(*) AS missing_pct,
       100.0 * count(*) FILTER (WHERE fm) / count(*) AS format_pct,
       100.0 * count(*) FILTER (WHERE o) / count(*) AS out_of_range_pct,
       100.0 * count(*) FILTER (WHERE orph) / count(*) AS orphan_pct
FROM flags GROUP BY 1
""".format(ms=_missing("operating_status"), mz=_missing("zone_id"), mt=_missing("equipment_type"))

CONVERTED_SENSORS = """
sv AS (
  SELECT *, lower(trim(sensor_type)) AS stype,
         CASE trim(unit) WHEN '°F' THEN (sensor_value - 32) * 5 / 9 WHEN 'uS/cm' THEN sensor_value / 1000
              WHEN 'klux' THEN sensor_value * 1000 ELSE sensor_value END AS v
  FROM sensor_readings
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
),
svp AS (
  SELECT *, CASE stype WHEN 'water_ph' THEN v BETWEEN 0 AND 14 WHEN 'dissolved_oxygen' THEN v BETWEEN 0 AND 30
                 WHEN 'electrical_conductivity' THEN v BETWEEN 0 AND 10 WHEN 'air_temperature' THEN v BETWEEN 10 AND 50
                 WHEN 'humidity' THEN v BETWEEN 10 AND 100 WHEN 'co2' THEN v BETWEEN 300 AND 2500
                 WHEN 'light_intensity' THEN v BETWEEN 0 AND 100000 ELSE false END AS plausible
  FROM sv
)"""

SENSOR_RULE_ERRORS_SQL = f"""
WITH {CONVERTED_SENSORS},
e AS (
  SELECT event_id, list_filter([
    CASE WHEN {_missing('facility_id')} THEN 'facility_id_missing' END,
    CASE WHEN {_missing('sensor_type')} THEN 'sensor_type_missing' END,
    CASE WHEN {_missing('sensor_status')} THEN 'sensor_status_missing' END,
    CASE WHEN {_missing('weather')} THEN 'weather_missing' END,
    CASE WHEN coalesce(upper(trim(sensor_status)) NOT IN ('HEALTHY', 'WARNING', 'FAILED'), true) THEN 'sensor_status_enum' END,
    CASE WHEN coalesce(stype NOT IN ('water_ph', 'dissolved_oxygen', 'electrical_conductivity', 'air_temperature',
                                     'humidity', 'co2', 'light_intensity'), true) THEN 'sensor_type_enum' END,
    CASE WHEN v IS NOT NULL AND NOT coalesce(plausible, false) THEN 'sensor_value_range' END
  ], lambda x: x IS NOT NULL) AS errors
  FROM svp
)
SELECT event_id, errors, len(errors) = 0 AS valid FROM e
"""

QUALITY_FLAGS_SQL = f"""
WITH {CONVERTED_SENSORS}
SELECT event_id, sensor_type,
       CASE WHEN upper(trim(sensor_status)) = 'FAILED' THEN 'FAULTY'
            WHEN v IS NOT NULL AND NOT coalesce(plausible, false) THEN 'OUT_OF_BOUNDS'
            WHEN v IS NULL THEN 'MISSING_VALUE' ELSE 'GOOD' END AS data_quality_flag
FROM svp
"""

CLASSIFY_READINGS_SQL = f"""
WITH {CONVERTED_SENSORS},
rng(t, lo, hi, m, slo, shi) AS (VALUES
  ('water_ph', 5.8, 6.5, 0.08, 5.5, 6.5), ('dissolved_oxygen', 6.0, 10.0, 0.12, 6.0, 10.0),
  ('electrical_conductivity', 1.8, 3.2, 0.10, 1.2, 2.4), ('air_temperature', 20.0, 28.0, 0.15, 18.0, 28.0),
  ('humidity', 55.0, 75.0, 0.15, 60.0, 80.0), ('co2', 600.0, 1200.0, 0.20, 600.0, 1500.0),
  ('light_intensity', 20000.0, 45000.0, 0.25, NULL, NULL))
SELECT s.event_id, s.stype AS sensor_type,
       CASE WHEN s.v IS NULL OR r.t IS NULL THEN NULL
            WHEN s.v BETWEEN r.lo AND r.hi THEN 'in_range'
            WHEN s.v BETWEEN r.lo - r.m * (r.hi - r.lo) AND r.hi + r.m * (r.hi - r.lo) THEN 'warning'
            ELSE 'beyond' END AS band,
       CASE WHEN s.v IS NULL OR r.slo IS NULL THEN NULL ELSE NOT (s.v BETWEEN r.slo AND r.shi) END AS safe_breach
FROM sv s LEFT JOIN rng r ON s.stype = r.t
"""

ENVIRONMENTAL_STABILITY_SQL = f"""
WITH {CONVERTED_SENSORS},
rng(t, lo, hi) AS (VALUES ('water_ph', 5.8, 6.5), ('dissolved_oxygen', 6.0, 10.0), ('electrical_conductivity', 1.8, 3.2),
  ('air_temperature', 20.0, 28.0), ('humidity', 55.0, 75.0), ('light_intensity', 20000.0, 45000.0)),
g AS (
  SELECT upper(trim(s.facility_id)) AS facility_id, 100.0 * count(*) FILTER (WHERE s.v BETWEEN r.lo AND r.hi) / count(*) AS value
  FROM sv s JOIN rng r ON s.stype = r.t WHERE s.v IS NOT NULL GROUP BY 1
)
SELECT facility_id, value, 98.0 AS target, value >= 98 AS meets_target FROM g
"""

OUT_OF_RANGE_TREND_SQL = f"""
WITH {CONVERTED_SENSORS},
rng(t, lo, hi) AS (VALUES ('water_ph', 5.8, 6.5), ('dissolved_oxygen', 6.0, 10.0), ('electrical_conductivity', 1.8, 3.2),
  ('air_temperature', 20.0, 28.0), ('humidity', 55.0, 75.0), ('co2', 600.0, 1200.0),
  ('light_intensity', 20000.0, 45000.0)),
g AS (
  SELECT upper(trim(s.facility_id)) AS facility_id, CAST(date_trunc('month', timezone('UTC', s."timestamp")) AS DATE) AS month,
         CAST(count(*) FILTER (WHERE NOT (s.v BETWEEN r.lo AND r.hi)) AS DOUBLE) AS value
  FROM sv s JOIN rng r ON s.stype = r.t WHERE s.v IS NOT NULL GROUP BY 1, 2
)
SELECT g.facility_id, g.month, g.value, p.value AS target, CASE WHEN p.value IS NOT NULL THEN g.value < p.value END AS meets_target
FROM g LEFT JOIN g p ON p.facility_id = g.facility_id AND p.month = CAST(g.month - INTERVAL 1 MONTH AS DATE)
"""

SENSOR_AVAILABILITY_SQL = """
WITH span AS (
  SELECT min(CAST(timezone('UTC', "timestamp") AS DATE)) AS lo, max(CAST(timezone('UTC', "timestamp") AS DATE)) AS hi
  FROM equipment_readings
),
days AS (SELECT CAST(d AS DATE) AS day FROM span, range(span.lo, span.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
rep AS (
  SELECT DISTINCT upper(trim(facility_id)) AS facility_id, lower(trim(sensor_type)) AS st,
         CAST(timezone('UTC', "timestamp") AS DATE) AS day
  FROM sensor_readings
  WHERE sensor_value IS NOT NULL AND coalesce(upper(sensor_status) <> 'FAILED', true)
    AND lower(trim(sensor_type)) IN ('water_ph', 'dissolved_oxygen', 'electrical_conductivity', 'air_temperature',
                                     'humidity', 'co2', 'light_intensity')
),
n AS (SELECT facility_id, day, count(*) AS k FROM rep GROUP BY 1, 2)
SELECT f.facility_id, d.day, 100.0 * coalesce(n.k, 0) / 7 AS value, 99.0 AS target,
       100.0 * coalesce(n.k, 0) / 7 >= 99 AS meets_target
FROM farm_sites f CROSS JOIN days d LEFT JOIN n ON n.facility_id = f.facility_id AND n.day = d.day
"""

SENSOR_OFFLINE_SQL = """
WITH ev AS (
  SELECT upper(trim(facility_id)) AS facility_id, lower(trim(sensor_type)) AS sensor_type, "timestamp", event_id
  FROM sensor_readings
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
),
n AS (
  SELECT *, lead("timestamp") OVER (PARTITION BY facility_id, sensor_type ORDER BY "timestamp", event_id) AS nxt
  FROM ev
),
latest AS (SELECT max("timestamp") AS m FROM sensor_readings)
SELECT facility_id, sensor_type, "timestamp" AS last_seen, "timestamp" + INTERVAL 2 HOUR AS offline_at, nxt AS resumed_at
FROM n, latest
WHERE (nxt IS NOT NULL AND epoch_us(nxt) - epoch_us("timestamp") > 7200e6)
   OR (nxt IS NULL AND latest.m > "timestamp" + INTERVAL 2 HOUR)
"""

ASSET_HISTORY_SCD2_SQL = """
WITH a AS (SELECT DISTINCT equipment_id, changed_at, upper(trim(zone_id)) AS zone_id, model FROM assets),
p AS (
  SELECT *, lag(zone_id) OVER w AS pz, lag(model) OVER w AS pm, row_number() OVER w AS rn
  FROM a WINDOW w AS (PARTITION BY equipment_id ORDER BY changed_at)
),
v AS (
  SELECT equipment_id, changed_at AS valid_from, zone_id, model FROM p
  WHERE rn = 1 OR pz IS DISTINCT FROM zone_id OR pm IS DISTINCT FROM model
)
SELECT equipment_id, valid_from, lead(valid_from) OVER (PARTITION BY equipment_id ORDER BY valid_from) AS valid_to,
       zone_id, model, lead(valid_from) OVER (PARTITION BY equipment_id ORDER BY valid_from) IS NULL AS is_current
FROM v
"""

CROP_BATCHES = """
ce AS (
  SELECT *, upper(trim(lifecycle_stage)) AS stage FROM crop_readings
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
),
bt AS (
  SELECT crop_batch_id,
         arg_max(upper(trim(facility_id)), row("timestamp", event_id)) AS facility_id,
         arg_max(health_score, row("timestamp", event_id)) AS last_health,
         bool_or(stage = 'HARVESTED') AS harvested,
         coalesce(bool_or(is_active = false), false) AS inactive
  FROM ce GROUP BY 1
)"""

CROP_MORTALITY_RATE_SQL = f"""
WITH {CROP_BATCHES},
g AS (
  SELECT facility_id,
         100.0 * count(*) FILTER (WHERE NOT harvested AND (inactive OR coalesce(last_health < 20, false))) / count(*) AS value
  FROM bt GROUP BY 1
)
SELECT facility_id, value, 5.0 AS target, value < 5 AS meets_target FROM g
"""

CYCLE_COMPLETION_RATE_SQL = f"""
WITH {CROP_BATCHES},
g AS (SELECT facility_id, 100.0 * count(*) FILTER (WHERE harvested) / count(*) AS value FROM bt GROUP BY 1)
SELECT facility_id, value, 98.0 AS target, value >= 98 AS meets_target FROM g
"""

CROP_HEALTH_SCORE_SQL = f"""
WITH {CROP_BATCHES},
rows AS (
  SELECT b.facility_id, c.health_score,
         0.20 * abs(c.ambient_temperature_celsius - p.optimal_temp_c) + 0.05 * abs(c.ambient_humidity_percent - p.optimal_humidity_pct)
         + 4 * abs(c.water_ph - p.optimal_ph) + 1.5 * abs(c.electrical_conductivity - p.optimal_ec) AS s
  FROM ce c JOIN bt b USING (crop_batch_id)
  LEFT JOIN crop_specs p ON lower(trim(c.crop_type)) = lower(trim(p.display_name))
  WHERE NOT b.harvested AND NOT b.inactive
),
g AS (
  SELECT facility_id, avg(health_score) AS a, 100.0 * count(*) FILTER (WHERE s <= 1) / nullif(count(s), 0) AS b FROM rows GROUP BY 1
),
v AS (
  SELECT facility_id, CASE WHEN a IS NULL AND b IS NULL THEN NULL
                           ELSE (coalesce(a, 0) + coalesce(b, 0)) / ((a IS NOT NULL)::INT + (b IS NOT NULL)::INT) END AS value
  FROM g
)
SELECT facility_id, value, 95.0 AS target, value >= 95 AS meets_target FROM v
"""

STAGE_ORDER_VIOLATIONS_SQL = """
WITH ev AS (
  SELECT event_id, crop_batch_id, "timestamp", upper(trim(lifecycle_stage)) AS stage FROM crop_readings
  WHERE event_type IN ('CropLifecycleEvent', 'crop_lifecycle', 'crop.batch.lifecycle')
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
),
o AS (
  SELECT *, CASE stage WHEN 'GERMINATION' THEN 1 WHEN 'SEEDLING' THEN 2 WHEN 'VEGETATIVE' THEN 3 WHEN 'MATURE' THEN 4
                 WHEN 'HARVESTED' THEN 5 END AS ord
  FROM ev
),
p AS (
  SELECT *, lag(stage) OVER w AS prev_stage, lag(ord) OVER w AS prev_ord, row_number() OVER w AS rn
  FROM o WHERE ord IS NOT NULL AND crop_batch_id IS NOT NULL
  WINDOW w AS (PARTITION BY crop_batch_id ORDER BY "timestamp", event_id)
)
SELECT event_id, crop_batch_id, prev_stage AS previous_stage, stage AS lifecycle_stage,
       CASE WHEN ord < prev_ord THEN 'regressed' WHEN ord = prev_ord THEN 'repeated' ELSE 'skipped' END AS kind
FROM p WHERE rn > 1 AND (ord < prev_ord OR ord = prev_ord OR ord > prev_ord + 1)
"""

MAINTENANCE_IMPACT_SQL = """
WITH s AS (
  SELECT *, upper(trim(maintenance_status)) AS st FROM work_orders
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
),
done AS (
  SELECT work_order_id, maintenance_cycle, "timestamp" AS completed_at, equipment_id FROM s WHERE st = 'COMPLETED'
  QUALIFY row_number() OVER (PARTITION BY work_order_id, maintenance_cycle ORDER BY "timestamp", event_id) = 1
),
started AS (
  SELECT work_order_id, maintenance_cycle, min("timestamp") AS s FROM s WHERE st = 'IN_PROGRESS' GROUP BY 1, 2
),
ep AS (
  SELECT d.work_order_id, d.maintenance_cycle, d.equipment_id, coalesce(st.s, d.completed_at) AS started_at, d.completed_at
  FROM done d LEFT JOIN started st USING (work_order_id, maintenance_cycle)
),
r AS (
  SELECT * FROM equipment_readings
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
)
SELECT ep.work_order_id, ep.maintenance_cycle, ep.equipment_id, ep.started_at, ep.completed_at,
       avg(r.health) FILTER (WHERE r."timestamp" >= ep.started_at - INTERVAL 24 HOUR AND r."timestamp" < ep.started_at) AS health_before,
       avg(r.health) FILTER (WHERE r."timestamp" > ep.completed_at AND r."timestamp" <= ep.completed_at + INTERVAL 24 HOUR) AS health_after,
       avg(r.failure_probability) FILTER (WHERE r."timestamp" >= ep.started_at - INTERVAL 24 HOUR AND r."timestamp" < ep.started_at)
         AS risk_before,
       avg(r.failure_probability) FILTER (WHERE r."timestamp" > ep.completed_at AND r."timestamp" <= ep.completed_at + INTERVAL 24 HOUR)
         AS risk_after,
       count(r.event_id) FILTER (WHERE r."timestamp" >= ep.started_at - INTERVAL 24 HOUR AND r."timestamp" < ep.started_at)::BIGINT
         AS readings_before,
       count(r.event_id) FILTER (WHERE r."timestamp" > ep.completed_at AND r."timestamp" <= ep.completed_at + INTERVAL 24 HOUR)::BIGINT
         AS readings_after
FROM ep LEFT JOIN r ON r.equipment_id = ep.equipment_id
GROUP BY 1, 2, 3, 4, 5
"""

PERIOD_TREND_SQL = """
WITH span AS (
  SELECT min(CAST(timezone('UTC', "timestamp") AS DATE)) AS lo, max(CAST(timezone('UTC', "timestamp") AS DATE)) AS hi
  FROM equipment_readings
),
days AS (SELECT CAST(d AS DATE) AS day FROM span, range(span.lo, span.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
al AS (
  SELECT upper(trim(facility_id)) AS facility_id, CAST(timezone('UTC', raised_at) AS DATE) AS day, count(*) AS n
  FROM alerts WHERE upper(trim(severity)) = 'CRITICAL' GROUP BY 1, 2
),
c AS (
  SELECT * FROM crop_readings
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
),
cg AS (
  SELECT upper(trim(facility_id)) AS facility_id, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
         count(DISTINCT crop_batch_id) FILTER (WHERE upper(trim(lifecycle_stage)) = 'HARVESTED') AS h,
         avg(biomass_grams) AS b
  FROM c GROUP BY 1, 2
)
SELECT f.facility_id, d.day, coalesce(al.n, 0)::BIGINT AS critical_alerts, coalesce(cg.h, 0)::BIGINT AS harvested_batches,
       cg.b AS mean_biomass_g
FROM farm_sites f CROSS JOIN days d
LEFT JOIN al ON al.facility_id = f.facility_id AND al.day = d.day
LEFT JOIN cg ON cg.facility_id = f.facility_id AND cg.day = d.day
"""

EXPECTED_WEAR_SQL = f"""
WITH {FIRST_EQUIPMENT_COPY}, {SERVICES},
p AS (
  SELECT *, lag("timestamp") OVER w AS pts, lag(current_load) OVER w AS pload, lag(segment) OVER w AS pseg,
         row_number() OVER w AS rn
  FROM seg WINDOW w AS (PARTITION BY equipment_id ORDER BY "timestamp", event_id)
),
d AS (
  SELECT *, CASE WHEN rn > 1 AND pseg = segment
                 THEN 0.002 * (epoch_us("timestamp") - epoch_us(pts)) / 3.6e9 * (0.5 + coalesce(pload, 0) / 100)
                 ELSE 0 END AS dec
  FROM p
),
c AS (
  SELECT *, sum(dec) OVER (PARTITION BY equipment_id, segment ORDER BY "timestamp", event_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wear,
         first_value(health) OVER (PARTITION BY equipment_id, segment ORDER BY "timestamp", event_id) AS seg_health,
         min(segment) OVER (PARTITION BY equipment_id) AS first_seg
  FROM d
),
e AS (
  SELECT c.event_id, c.equipment_id, c.health,
         CASE WHEN c.segment = c.first_seg THEN c.seg_health ELSE 100.0 END AS start, s.wear_multiplier AS wm, c.wear
  FROM c LEFT JOIN equipment_specs s ON lower(trim(c.equipment_type)) = s.equipment_type
)
SELECT event_id, equipment_id,
       CASE WHEN wm IS NULL OR start IS NULL THEN NULL ELSE greatest(0.0, start - wear * wm) END AS expected_health,
       health - CASE WHEN wm IS NULL OR start IS NULL THEN NULL ELSE greatest(0.0, start - wear * wm) END AS health_gap
FROM e
"""
