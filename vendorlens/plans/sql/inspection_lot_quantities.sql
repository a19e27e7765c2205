SELECT * FROM inspection_lot_quantities
