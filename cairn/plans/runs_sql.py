"""DuckDB SQL stating what the run-event queries return, over the raw ``flow_runs`` table."""

# Distinct events with the flow named in their JSON body (NULL for malformed bodies).
EVENTS = """ev AS (
  SELECT DISTINCT event_id, ts, type,
         CASE WHEN json_valid(event) THEN json_extract_string(event, '$.data.flow') END AS flow
  FROM flow_runs)"""

RUNS = f"""{EVENTS},
runs AS (
  SELECT event_id, flow, ts, CASE type WHEN 'FlowRunSuccess' THEN 'success' ELSE 'error' END AS status
  FROM ev WHERE type IN ('FlowRunSuccess', 'FlowRunError') AND flow IS NOT NULL)"""

DOWNSTREAM_TRIGGERS = f"""WITH {EVENTS},
rules(automation, type, flow, action, target) AS (VALUES
  ('downstreams', 'FlowRunSuccess', 'extract-load', 'run_flow', 'transform-demo'),
  ('run_transform', 'FlowRunSuccess', 'extract-load', 'run_flow', 'transform'),
  ('transform-demo', 'FlowRunSuccess', 'transform', 'run_flow', 'metrics'),
  ('transform-demo', 'FlowRunSuccess', 'transform', 'run_flow', 'llm'),
  ('notifications', 'FlowRunSuccess', 'transform-demo', 'notify', 'transform-demo'),
  ('notifications', 'FlowRunError', 'transform-demo', 'notify', 'transform-demo'))
SELECT ev.event_id, ev.ts, r.automation, r.action, r.target
FROM ev JOIN rules r ON ev.type = r.type AND ev.flow = r.flow"""

RUN_STATUS_TRANSITIONS = f"""WITH {RUNS},
p AS (SELECT *, lag(status) OVER (PARTITION BY flow ORDER BY ts, event_id) AS previous_status FROM runs)
SELECT event_id, flow, ts, status, previous_status,
       CASE WHEN status = 'success' AND previous_status = 'success' THEN 'still_ok'
            WHEN status = 'success' THEN 'recovered'
            WHEN previous_status = 'error' THEN 'still_failing'
            ELSE 'newly_failing' END AS transition
FROM p"""

RUN_FAILURE_STREAKS = f"""WITH {RUNS},
n AS (SELECT *, sum(CASE WHEN status = 'success' THEN 1 ELSE 0 END)
                  OVER (PARTITION BY flow ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS grp FROM runs),
s AS (SELECT flow, grp, arg_min(event_id, (ts, event_id)) AS first_event_id, arg_max(event_id, (ts, event_id)) AS last_event_id,
             min(ts) AS started_at, max(ts) AS ended_at, count(*)::BIGINT AS failed_runs
      FROM n WHERE status = 'error' GROUP BY flow, grp)
SELECT s.flow, s.first_event_id, s.last_event_id, s.started_at, s.ended_at, s.failed_runs,
       ok.event_id AS recovered_by_event_id
FROM s LEFT JOIN n ok ON ok.flow = s.flow AND ok.status = 'success' AND ok.grp = s.grp + 1"""

FLOW_RUN_DAILY_STATUS = f"""WITH {EVENTS}
SELECT CAST(ts AS DATE) AS day, flow, type, count(DISTINCT event_id)::BIGINT AS events FROM ev GROUP BY 1, 2, 3"""

ORACLES = {
    "downstream_triggers": DOWNSTREAM_TRIGGERS,
    "run_status_transitions": RUN_STATUS_TRANSITIONS,
    "run_failure_streaks": RUN_FAILURE_STREAKS,
    "flow_run_daily_status": FLOW_RUN_DAILY_STATUS,
}
