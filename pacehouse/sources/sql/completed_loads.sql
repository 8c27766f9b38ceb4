-- The distinct audit events that announce a completed load job.
WITH completions AS (
    SELECT DISTINCT
        event_id, logged_at,
        CASE WHEN json_valid(body) THEN body -> '$.data.protoPayload.serviceData.jobCompletedEvent' END AS doc
    FROM audit_events
    WHERE event_type = 'google.cloud.audit.log.v1.written'
        AND service_name = 'warehouse.example'
        AND method_name = 'jobservice.jobcompleted'
)
SELECT
    event_id, logged_at,
    if(json_type(doc, '$.job.jobId') = 'VARCHAR', doc ->> '$.job.jobId', NULL) AS job_id,
    if(json_type(doc, '$.job.tableId') = 'VARCHAR', doc ->> '$.job.tableId', NULL) AS table_id,
    coalesce(json_type(doc, '$.job.error'), 'NULL') != 'NULL' AS failed
FROM completions
WHERE (doc ->> '$.eventName') = 'load_job_completed'
