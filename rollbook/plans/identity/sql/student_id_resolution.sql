SELECT old_student_id, surviving_student_id, hops FROM merge_links LEFT JOIN resolved_ids USING (old_student_id)
