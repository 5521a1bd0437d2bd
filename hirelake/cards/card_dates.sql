-- Each card's date text, read as Russian and as English.
WITH texts AS (
    SELECT DISTINCT card_id, date_text, seen_at::DATE AS run_date,
           lower(trim(regexp_replace(date_text, '[\s\pZ]+', ' ', 'g'))) AS text
    FROM listing_cards
), parts AS (
    SELECT *,
           regexp_extract(text, '^(\d\d?) (\S+)(?: (\d{4})(?: ?г\.)?)?$', ['d', 'm', 'y']) AS ru,
           ['января', 'февраля', 'марта', 'апреля', 'мая', 'июня', 'июля', 'августа',
            'сентября', 'октября', 'ноября', 'декабря'] AS months
    FROM texts
), numbered AS (
    SELECT *, list_position(
        list_transform(months, lambda m: ru.m IN (m, m[:3], m[:3] || '.')), true
    ) AS month
    FROM parts
)
SELECT card_id, date_text,
       CASE WHEN month IS NOT NULL THEN
                try_cast(if(ru.y = '', year(run_date)::TEXT, ru.y) || '-' || month || '-' || ru.d
                         AS DATE)
            WHEN regexp_full_match(text, '\d\d\.\d\d\.\d{4}')
                THEN try_strptime(text, '%d.%m.%Y')::DATE
            WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d(t\d\d:\d\d:\d\d)?') THEN
                try_strptime(text, ['%Y-%m-%d', '%Y-%m-%dt%H:%M:%S'])::DATE
            WHEN regexp_full_match(text, '\d{1,3} (день|дня|дней) назад') THEN
                run_date - split_part(text, ' ', 1)::INT
            ELSE run_date + 1 - list_position(['сегодня', 'вчера', 'позавчера'], text)
       END AS russian,
       CASE WHEN regexp_full_match(text, '[a-z]+ \d\d?, \d{4}|\d\d? [a-z]+ \d{4}') THEN
                try_strptime(text, ['%B %d, %Y', '%b %d, %Y', '%d %B %Y', '%d %b %Y'])::DATE
            WHEN regexp_full_match(text, '\d{1,3} days? ago')
                THEN run_date - split_part(text, ' ', 1)::INT
            ELSE run_date + 1 - list_position(['today', 'yesterday'], text)
       END AS english
FROM numbered
