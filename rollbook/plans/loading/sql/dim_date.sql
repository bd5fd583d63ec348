SELECT strftime(date, '%Y%m%d')::INTEGER AS date_sk, date, day(date)::INTEGER AS day, month(date)::INTEGER AS month,
       year, quarter(date)::INTEGER AS quarter, (isodow(date) % 7)::INTEGER AS day_of_week,
       dayname(date) AS day_name, monthname(date) AS month_name, isodow(date) >= 6 AS is_weekend,
       year AS fiscal_year, quarter AS fiscal_quarter
FROM (
    SELECT year, make_date(year, 1, 1) + range::INTEGER AS date
    FROM (SELECT DISTINCT year(enrollment_date)::INTEGER AS year FROM enrollments), range(366)
)
WHERE year(date) = year
