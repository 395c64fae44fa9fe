SELECT user_id, payer, if(payer = 1, 'paying', 'non_paying') AS payer_group FROM players
