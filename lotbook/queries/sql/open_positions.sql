-- uses: value_positions
SELECT * FROM value_positions WHERE quantity_signed <> 0
