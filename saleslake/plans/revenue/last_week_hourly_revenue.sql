-- What the hourly forecast is compared with.
SELECT heure, revenue AS ca_horaire, lag(revenue, 168) OVER (ORDER BY heure) AS ca_week_before
FROM {hourly_revenue}
QUALIFY hour_no >= 42 * 24
