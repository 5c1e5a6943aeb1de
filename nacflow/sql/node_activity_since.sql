-- Activity per policy node since a given time: authentication outcomes, accounting
-- session starts and stops, posture results, and distinct endpoints seen.
-- Parameters: :since (timestamp)
WITH auth AS (
  SELECT ise_node,
         count_if(passed = 'Pass') AS auth_passed,
         count_if(passed = 'Fail') AS auth_failed
  FROM radius_authentications
  WHERE timestamp > :since
  GROUP BY ise_node
), acct AS (
  SELECT ise_node,
         count_if(acct_status_type = 'Start') AS sessions_started,
         count_if(acct_status_type = 'Stop') AS sessions_stopped
  FROM radius_accounting
  WHERE timestamp > :since
  GROUP BY ise_node
), posture AS (
  SELECT ise_node,
         count_if(posture_status = 'Compliant') AS posture_compliant,
         count_if(posture_status = 'NonCompliant') AS posture_noncompliant
  FROM posture_assessments
  WHERE timestamp > :since
  GROUP BY ise_node
)
SELECT coalesce(auth.ise_node, acct.ise_node, posture.ise_node) AS ise_node,
       coalesce(auth_passed, 0) AS auth_passed,
       coalesce(auth_failed, 0) AS auth_failed,
       coalesce(sessions_started, 0) AS sessions_started,
       coalesce(sessions_stopped, 0) AS sessions_stopped,
       coalesce(posture_compliant, 0) AS posture_compliant,
       coalesce(posture_noncompliant, 0) AS posture_noncompliant
FROM auth
FULL OUTER JOIN acct ON auth.ise_node = acct.ise_node
FULL OUTER JOIN posture ON coalesce(auth.ise_node, acct.ise_node) = posture.ise_node
ORDER BY ise_node
