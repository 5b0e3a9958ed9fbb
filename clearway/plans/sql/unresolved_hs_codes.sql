SELECT hs_code, '未找到，人工核实' AS status FROM missing WHERE hs_code NOT IN (SELECT hs_code FROM new_rows)
