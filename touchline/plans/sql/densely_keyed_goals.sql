SELECT row_number() OVER (
           ORDER BY match_id, minute_regulation, team_name, family_name, given_name,
                    own_goal, penalty
       ) AS goal_key, *
FROM hist_goals
