SELECT avg(if(amount = 0, 1, 0)) AS zero_share FROM purchases
