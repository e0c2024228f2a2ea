SELECT * FROM t_loss_reserve
