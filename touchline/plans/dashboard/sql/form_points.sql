SELECT id, competition_id, team_id, loaded_at, count_if(piece = 'W')::INT AS wins, count_if(piece = 'D')::INT AS draws,
       count_if(piece = 'L')::INT AS losses, count_if(piece NOT IN ('W', 'D', 'L'))::INT AS unreadable,
       3 * wins + draws AS form_points
FROM (SELECT *, upper(trim(unnest(string_split(form, ',')), ' ')) AS piece FROM standings_snapshot WHERE form <> '')
GROUP BY id, competition_id, team_id, loaded_at
