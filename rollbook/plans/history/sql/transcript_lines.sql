SELECT * FROM named_sign_ups
