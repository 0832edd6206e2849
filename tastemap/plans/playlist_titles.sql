-- Weekly title of each run date: week of the month in seven-day blocks.
SELECT run_date, CAST((day(run_date) - 1) // 7 + 1 AS INTEGER) AS week,
       strftime(run_date, '%Y') || '년 ' || strftime(run_date, '%m') || '월 ' || CAST((day(run_date) - 1) // 7 + 1 AS VARCHAR) || '주차 월요일 추천 플레이리스트' AS title,
       strftime(run_date, '%Y') || '년 ' || strftime(run_date, '%m') || '월 ' || CAST((day(run_date) - 1) // 7 + 1 AS VARCHAR) || '주차 추천 플레이리스트' AS short_title
FROM (SELECT DISTINCT run_date FROM created_playlists)
