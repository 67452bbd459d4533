SELECT user_id,
       (SELECT count(*) FROM bot_accounts WHERE user_id = bots.user_id) AS n_listings,
       user_id IN (1, 78, 20849) AS is_fixed
FROM bots
