SELECT * FROM dropped_enrollments
