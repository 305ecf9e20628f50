SELECT yellow_card, second_yellow_card, red_card, sending_off,
       CASE 1 WHEN red_card THEN 'Red' WHEN sending_off THEN 'Red'
              WHEN second_yellow_card THEN 'Second Yellow' WHEN yellow_card THEN 'Yellow'
       END AS card_type,
       count(*) AS row_count
FROM hist_bookings GROUP BY ALL
