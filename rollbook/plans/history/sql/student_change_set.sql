SELECT student_id,
       CASE WHEN listed.student_id IS NULL THEN 'absent'
            WHEN today.student_id IS NULL THEN 'rejected'
            WHEN kept.student_id IS NULL THEN 'insert'
            WHEN differences <> '' THEN 'new_version'
            ELSE 'unchanged' END AS action,
       CASE WHEN action = 'new_version' THEN differences END AS changed_columns
FROM (SELECT DISTINCT student_id FROM students WHERE student_id IS NOT NULL) listed
FULL JOIN (FROM accepted_students QUALIFY extract_date = max(extract_date) OVER (PARTITION BY student_id)) kept
     USING (student_id)
LEFT JOIN member_students today USING (student_id),
LATERAL (
    SELECT concat_ws(',',
        if(coalesce(today.first_name, '') = coalesce(kept.first_name, ''), NULL, 'first_name'),
        if(coalesce(today.last_name, '') = coalesce(kept.last_name, ''), NULL, 'last_name'),
        if(coalesce(today.gender, '') = coalesce(kept.gender, ''), NULL, 'gender'),
        if(coalesce(today.email, '') = coalesce(kept.email, ''), NULL, 'email'),
        if(coalesce(today.department_id, '') = coalesce(kept.department_id, ''), NULL, 'department_id')
    ) AS differences
)
