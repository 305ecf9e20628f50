SELECT edition_year, count(*) AS matches_played,
       (SELECT coalesce(sum(goals_scored), 0)::BIGINT FROM goals_by_year g
        WHERE g.edition_year IS NOT DISTINCT FROM m.edition_year) AS goals_scored,
       (SELECT coalesce(sum(total_cards), 0)::BIGINT FROM cards_by_year c
        WHERE c.edition_year IS NOT DISTINCT FROM m.edition_year) AS total_cards
FROM match_editions m GROUP BY edition_year
