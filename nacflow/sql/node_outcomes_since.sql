-- Authentication outcomes and latency per node and policy set since a given time.
-- Parameters: :since (timestamp), :min_attempts (bigint)
SELECT ise_node,
       policy_set_name,
       count_if(passed = 'Pass') AS passed,
       count_if(passed = 'Fail') AS failed,
       count(*) AS total,
       max(response_time) AS max_resp_ms
FROM radius_authentications
WHERE timestamp > :since
GROUP BY ise_node, policy_set_name
HAVING count(*) >= :min_attempts
ORDER BY total DESC, ise_node, policy_set_name
