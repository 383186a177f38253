SELECT * FROM named_totals
