WITH dissected AS (
    SELECT *, regexp_extract(
        e ->> 'utcDate',
        '^(\d{4}-\d\d-\d\d)(?:[T ]([01]\d|2[0-4])(?::([0-5]\d)(?::((?:[0-5]\d|60)(?:[.,]\d+)?))?)?'
        || '(?:Z|([+-])(\d\d):?(\d\d)?)?)?$',
        ['d', 'h', 'm', 's', 'sign', 'oh', 'om']) AS p
    FROM {{raw_entries}}
    WHERE dataset = 'matches'
), dated AS (
    SELECT *, if(p.h = '24' AND regexp_matches(p.m || p.s, '[1-9]') OR p.s LIKE '60%' AND p.m <> '59',
                 NULL, try_cast(p.d AS DATE)) AS match_date,
           ('0' || p.h)::INT * 3600 + ('0' || p.m)::INT * 60 + ('0' || replace(p.s, ',', '.'))::DOUBLE
           - if(p.sign = '-', -1, 1) * (('0' || p.oh)::INT * 3600 + ('0' || p.om)::INT * 60) AS seconds
    FROM dissected
)
SELECT competition_code, entry_no::INT AS entry_no,
       (e ->> 'id')::BIGINT AS match_id,
       (competition ->> 'id')::BIGINT AS competition_id,
       if((competition -> 'name') IS NULL, '', competition ->> 'name') AS competition_name,
       (e ->> '$.season.id')::BIGINT AS season_id,
       (e ->> 'matchday')::INT AS matchday,
       if((e -> 'stage') IS NULL, '', e ->> 'stage') AS stage,
       e ->> 'utcDate' AS utc_date,
       match_date,
       (match_date + to_seconds(seconds)) AT TIME ZONE 'UTC' AS match_timestamp,
       e ->> 'status' AS status,
       (e ->> '$.homeTeam.id')::BIGINT AS home_team_id,
       if((e -> '$.homeTeam.name') IS NULL, '', e ->> '$.homeTeam.name') AS home_team_name,
       (e ->> '$.awayTeam.id')::BIGINT AS away_team_id,
       if((e -> '$.awayTeam.name') IS NULL, '', e ->> '$.awayTeam.name') AS away_team_name,
       (e ->> '$.score.fullTime.home')::INT AS home_score_fulltime,
       (e ->> '$.score.fullTime.away')::INT AS away_score_fulltime,
       (e ->> '$.score.halfTime.home')::INT AS home_score_halftime,
       (e ->> '$.score.halfTime.away')::INT AS away_score_halftime,
       e ->> '$.score.winner' AS winner,
       if((e -> '$.score.duration') IS NULL, 'REGULAR', e ->> '$.score.duration') AS duration,
       coalesce(array_to_string([coalesce(r ->> 'name', '') FOR r IN json_extract(e, '$.referees[*]')], ', '), '')
           AS referees,
       day(match_date)::INT AS day, month(match_date)::INT AS month, year(match_date)::INT AS year,
       (dayofweek(match_date) + 1)::INT AS day_of_week,
       run_at AS loaded_at
FROM dated
