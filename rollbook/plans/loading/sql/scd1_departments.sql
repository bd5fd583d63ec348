SELECT row_number() OVER (ORDER BY min(extract_date), department_id) AS department_sk, department_id,
       arg_max(department_name, extract_date) AS department_name, true AS is_active,
       min(extract_date)::TIMESTAMP AS created_at, max(extract_date)::TIMESTAMP AS updated_at
FROM (
    FROM accepted_departments
    QUALIFY department_name IS DISTINCT FROM
            lag(department_name) OVER (PARTITION BY department_id ORDER BY extract_date)
)
GROUP BY department_id
