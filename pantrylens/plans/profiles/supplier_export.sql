SELECT * FROM supplier_info AS exported(id, name, city, state)
