WITH span AS (SELECT min(rebate_month) AS least, max(rebate_month) AS latest FROM standardize_rebate),
     days AS (
         SELECT unnest(generate_series(@first_day(least), @first_day(latest), INTERVAL 1 MONTH)) AS day
         FROM span
     )
SELECT @month(day) AS month, day FROM days
