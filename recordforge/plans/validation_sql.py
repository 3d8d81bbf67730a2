"""DuckDB SQL stating the rejects of each validation job, as ``(key, reason)``.

Views are named like the raw tables. Case- and accent-insensitive equality is
written ``lower(strip_accents(x))``.
"""

_CUSTOMERS_R = """
d AS (SELECT DISTINCT * FROM customers),
cust_r0 AS (
  SELECT customer_id, 'duplicate_key' AS reason FROM d GROUP BY customer_id HAVING count(*) > 1
  UNION ALL SELECT customer_id, 'null:full_name' FROM d WHERE full_name IS NULL
  UNION ALL SELECT customer_id, 'null:email' FROM d WHERE email IS NULL
  UNION ALL SELECT customer_id, 'length:full_name' FROM d WHERE length(full_name) > 150
  UNION ALL SELECT customer_id, 'length:email' FROM d WHERE length(email) > 150
  UNION ALL SELECT customer_id, 'length:phone' FROM d WHERE length(phone) > 15
),
cu AS (
  SELECT customer_id, 'unique:email' AS reason FROM (
    SELECT customer_id,
           row_number() OVER (PARTITION BY lower(strip_accents(email)) ORDER BY customer_id) AS rn
    FROM d WHERE email IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM cust_r0)
  ) WHERE rn > 1
),
cust_rej AS (SELECT * FROM cust_r0 UNION SELECT * FROM cu),
cust_ok AS (SELECT * FROM d WHERE customer_id NOT IN (SELECT customer_id FROM cust_rej))
"""

VALIDATE_CUSTOMERS_SQL = f"WITH {_CUSTOMERS_R} SELECT DISTINCT * FROM cust_rej"

_PRODUCTS_R = """
p AS (SELECT DISTINCT * FROM products),
prod_rej AS (
  SELECT product_id, 'duplicate_key' AS reason FROM p GROUP BY product_id HAVING count(*) > 1
  UNION SELECT product_id, 'null:product_name' FROM p WHERE product_name IS NULL
  UNION SELECT product_id, 'null:price' FROM p WHERE price IS NULL
  UNION SELECT product_id, 'null:stock' FROM p WHERE stock IS NULL
  UNION SELECT product_id, 'length:product_name' FROM p WHERE length(product_name) > 150
  UNION SELECT product_id, 'check:price' FROM p WHERE price <= 0
  UNION SELECT product_id, 'check:stock' FROM p WHERE stock < 0
  UNION SELECT product_id, 'json:attributes' FROM p WHERE attributes IS NOT NULL AND NOT json_valid(attributes)
),
prod_ok AS (SELECT * FROM p WHERE product_id NOT IN (SELECT product_id FROM prod_rej))
"""

VALIDATE_PRODUCTS_SQL = f"WITH {_PRODUCTS_R} SELECT DISTINCT * FROM prod_rej"

_ORDERS_R = _CUSTOMERS_R + """,
o AS (SELECT DISTINCT * FROM shop_orders),
ord_rej AS (
  SELECT order_id, 'duplicate_key' AS reason FROM o GROUP BY order_id HAVING count(*) > 1
  UNION SELECT order_id, 'null:customer_id' FROM o WHERE customer_id IS NULL
  UNION SELECT order_id, 'orphan:customer_id' FROM o
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM cust_ok)
  UNION SELECT order_id, 'enum:status' FROM o
    WHERE status IS NOT NULL AND lower(status) NOT IN ('pending', 'shipped', 'delivered', 'cancelled')
),
ord_ok AS (SELECT * FROM o WHERE order_id NOT IN (SELECT order_id FROM ord_rej))
"""

VALIDATE_SHOP_ORDERS_SQL = f"WITH {_ORDERS_R} SELECT DISTINCT * FROM ord_rej"

_ITEMS_R = _ORDERS_R + "," + _PRODUCTS_R + """,
i AS (SELECT DISTINCT * FROM order_items),
item_r0 AS (
  SELECT order_item_id, 'duplicate_key' AS reason FROM i GROUP BY order_item_id HAVING count(*) > 1
  UNION SELECT order_item_id, 'check:quantity' FROM i WHERE quantity <= 0
  UNION SELECT order_item_id, 'orphan:order_id' FROM i
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM ord_ok)
  UNION SELECT order_item_id, 'orphan:product_id' FROM i
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM prod_ok)
),
item_u AS (
  SELECT order_item_id, 'unique:order_id,product_id' AS reason FROM (
    SELECT order_item_id,
           row_number() OVER (PARTITION BY order_id, product_id ORDER BY order_item_id) AS rn
    FROM i WHERE order_id IS NOT NULL AND product_id IS NOT NULL
      AND order_item_id NOT IN (SELECT order_item_id FROM item_r0)
  ) WHERE rn > 1
),
item_rej AS (SELECT * FROM item_r0 UNION SELECT * FROM item_u),
item_ok AS (SELECT * FROM i WHERE order_item_id NOT IN (SELECT order_item_id FROM item_rej))
"""

VALIDATE_ORDER_ITEMS_SQL = f"WITH {_ITEMS_R} SELECT DISTINCT * FROM item_rej"

VALIDATE_PAYMENTS_SQL = f"""WITH {_ORDERS_R},
y AS (SELECT DISTINCT * FROM payments)
SELECT payment_id, 'duplicate_key' AS reason FROM y GROUP BY payment_id HAVING count(*) > 1
UNION SELECT payment_id, 'orphan:order_id' FROM y
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM ord_ok)
UNION SELECT payment_id, 'enum:payment_method' FROM y
  WHERE payment_method IS NOT NULL AND lower(payment_method) NOT IN ('card', 'upi', 'netbanking', 'cash')
"""

_TREATMENTS_R = """
t AS (SELECT DISTINCT * FROM treatments),
treat_rej AS (
  SELECT treatment_id, 'duplicate_key' AS reason FROM t GROUP BY treatment_id HAVING count(*) > 1
  UNION SELECT treatment_id, 'null:treatment_name' FROM t WHERE treatment_name IS NULL
  UNION SELECT treatment_id, 'length:treatment_name' FROM t WHERE length(treatment_name) > 150
  UNION SELECT treatment_id, 'check:cost' FROM t WHERE cost < 0
),
treat_ok AS (SELECT * FROM t WHERE treatment_id NOT IN (SELECT treatment_id FROM treat_rej))
"""

VALIDATE_TREATMENTS_SQL = f"WITH {_TREATMENTS_R} SELECT DISTINCT * FROM treat_rej"

_DOCTORS_R = """
doc AS (SELECT DISTINCT * FROM doctors),
doc_r0 AS (
  SELECT doctor_id, 'duplicate_key' AS reason FROM doc GROUP BY doctor_id HAVING count(*) > 1
  UNION SELECT doctor_id, 'null:full_name' FROM doc WHERE full_name IS NULL
  UNION SELECT doctor_id, 'length:full_name' FROM doc WHERE length(full_name) > 150
  UNION SELECT doctor_id, 'length:specialization' FROM doc WHERE length(specialization) > 100
  UNION SELECT doctor_id, 'check:salary' FROM doc WHERE salary <= 0
  UNION SELECT doctor_id, 'orphan:department_id' FROM doc
    WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM departments)
),
doc_v AS (SELECT doctor_id, supervisor_id FROM doc WHERE doctor_id NOT IN (SELECT doctor_id FROM doc_r0)),
doc_bad AS (
  WITH RECURSIVE bad(doctor_id) AS (
    SELECT doctor_id FROM doc_v
    WHERE supervisor_id IS NOT NULL AND supervisor_id <> doctor_id
      AND supervisor_id NOT IN (SELECT doctor_id FROM doc_v)
    UNION
    SELECT v.doctor_id FROM doc_v v JOIN bad b ON v.supervisor_id = b.doctor_id
  )
  SELECT doctor_id FROM bad
),
doc_rej AS (SELECT * FROM doc_r0 UNION SELECT doctor_id, 'orphan:supervisor_id' FROM doc_bad),
doc_ok AS (SELECT * FROM doc WHERE doctor_id NOT IN (SELECT doctor_id FROM doc_rej))
"""

VALIDATE_DOCTORS_SQL = f"WITH {_DOCTORS_R} SELECT DISTINCT * FROM doc_rej"

_PATIENTS_R = """
pa AS (SELECT DISTINCT * FROM patients),
pat_rej AS (
  SELECT patient_id, 'duplicate_key' AS reason FROM pa GROUP BY patient_id HAVING count(*) > 1
  UNION SELECT patient_id, 'null:full_name' FROM pa WHERE full_name IS NULL
  UNION SELECT patient_id, 'length:full_name' FROM pa WHERE length(full_name) > 150
  UNION SELECT patient_id, 'length:phone' FROM pa WHERE length(phone) > 15
  UNION SELECT patient_id, 'enum:gender' FROM pa
    WHERE gender IS NOT NULL AND lower(gender) NOT IN ('male', 'female', 'other')
),
pat_ok AS (SELECT * FROM pa WHERE patient_id NOT IN (SELECT patient_id FROM pat_rej))
"""

VALIDATE_PATIENTS_SQL = f"WITH {_PATIENTS_R} SELECT DISTINCT * FROM pat_rej"

_APPOINTMENTS_R = _DOCTORS_R + "," + _PATIENTS_R + """,
ap AS (SELECT DISTINCT * FROM appointments),
app_rej AS (
  SELECT appointment_id, 'duplicate_key' AS reason FROM ap GROUP BY appointment_id HAVING count(*) > 1
  UNION SELECT appointment_id, 'orphan:patient_id' FROM ap
    WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM pat_ok)
  UNION SELECT appointment_id, 'orphan:doctor_id' FROM ap
    WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM doc_ok)
  UNION SELECT appointment_id, 'enum:status' FROM ap
    WHERE status IS NOT NULL AND lower(status) NOT IN ('scheduled', 'completed', 'cancelled')
),
app_ok AS (SELECT * FROM ap WHERE appointment_id NOT IN (SELECT appointment_id FROM app_rej))
"""

VALIDATE_APPOINTMENTS_SQL = f"WITH {_APPOINTMENTS_R} SELECT DISTINCT * FROM app_rej"

_LINES_R = _APPOINTMENTS_R + "," + _TREATMENTS_R + """,
l AS (SELECT DISTINCT * FROM patient_treatments),
line_r0 AS (
  SELECT pt_id, 'duplicate_key' AS reason FROM l GROUP BY pt_id HAVING count(*) > 1
  UNION SELECT pt_id, 'orphan:appointment_id' FROM l
    WHERE appointment_id IS NOT NULL AND appointment_id NOT IN (SELECT appointment_id FROM app_ok)
  UNION SELECT pt_id, 'orphan:treatment_id' FROM l
    WHERE treatment_id IS NOT NULL AND treatment_id NOT IN (SELECT treatment_id FROM treat_ok)
),
line_u AS (
  SELECT pt_id, 'unique:appointment_id,treatment_id' AS reason FROM (
    SELECT pt_id, row_number() OVER (PARTITION BY appointment_id, treatment_id ORDER BY pt_id) AS rn
    FROM l WHERE appointment_id IS NOT NULL AND treatment_id IS NOT NULL
      AND pt_id NOT IN (SELECT pt_id FROM line_r0)
  ) WHERE rn > 1
),
line_rej AS (SELECT * FROM line_r0 UNION SELECT * FROM line_u),
line_ok AS (SELECT * FROM l WHERE pt_id NOT IN (SELECT pt_id FROM line_rej))
"""

VALIDATE_PATIENT_TREATMENTS_SQL = f"WITH {_LINES_R} SELECT DISTINCT * FROM line_rej"

VALIDATE_BILLING_SQL = f"""WITH {_APPOINTMENTS_R},
b AS (SELECT DISTINCT * FROM billing),
r0 AS (
  SELECT bill_id, 'duplicate_key' AS reason FROM b GROUP BY bill_id HAVING count(*) > 1
  UNION SELECT bill_id, 'orphan:appointment_id' FROM b
    WHERE appointment_id IS NOT NULL AND appointment_id NOT IN (SELECT appointment_id FROM app_ok)
  UNION SELECT bill_id, 'enum:payment_status' FROM b
    WHERE payment_status IS NOT NULL AND lower(payment_status) NOT IN ('pending', 'paid')
),
u AS (
  SELECT bill_id, 'unique:appointment_id' AS reason FROM (
    SELECT bill_id, row_number() OVER (PARTITION BY appointment_id ORDER BY bill_id) AS rn
    FROM b WHERE appointment_id IS NOT NULL AND bill_id NOT IN (SELECT bill_id FROM r0)
  ) WHERE rn > 1
)
SELECT DISTINCT * FROM (SELECT * FROM r0 UNION ALL SELECT * FROM u)
"""

LOAD_SHOP_TABLES_SQL = f"""
WITH {_ITEMS_R},
y AS (SELECT DISTINCT * FROM payments),
pay_rej AS (
  SELECT payment_id FROM y GROUP BY payment_id HAVING count(*) > 1
  UNION SELECT payment_id FROM y WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM ord_ok)
  UNION SELECT payment_id FROM y
    WHERE payment_method IS NOT NULL AND lower(payment_method) NOT IN ('card', 'upi', 'netbanking', 'cash')
),
counts(table_name, input_rows, distinct_rows, accepted_rows) AS (
  SELECT 'customers', (SELECT count(*) FROM customers), (SELECT count(*) FROM d), (SELECT count(*) FROM cust_ok)
  UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM p), (SELECT count(*) FROM prod_ok)
  UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM o), (SELECT count(*) FROM ord_ok)
  UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items), (SELECT count(*) FROM i), (SELECT count(*) FROM item_ok)
  UNION ALL SELECT 'payments', (SELECT count(*) FROM payments), (SELECT count(*) FROM y),
                   (SELECT count(*) FROM y WHERE payment_id NOT IN (SELECT payment_id FROM pay_rej))
)
SELECT table_name, input_rows, accepted_rows, distinct_rows - accepted_rows AS rejected_rows FROM counts
"""

LOAD_HOSPITAL_TABLES_SQL = f"""
WITH {_LINES_R},
b AS (SELECT DISTINCT * FROM billing),
bill_r0 AS (
  SELECT bill_id FROM b GROUP BY bill_id HAVING count(*) > 1
  UNION SELECT bill_id FROM b WHERE appointment_id IS NOT NULL AND appointment_id NOT IN (SELECT appointment_id FROM app_ok)
  UNION SELECT bill_id FROM b
    WHERE payment_status IS NOT NULL AND lower(payment_status) NOT IN ('pending', 'paid')
),
bill_u AS (
  SELECT bill_id FROM (
    SELECT bill_id, row_number() OVER (PARTITION BY appointment_id ORDER BY bill_id) AS rn
    FROM b WHERE appointment_id IS NOT NULL AND bill_id NOT IN (SELECT bill_id FROM bill_r0)
  ) WHERE rn > 1
),
counts(table_name, input_rows, distinct_rows, accepted_rows) AS (
  SELECT 'departments', (SELECT count(*) FROM departments), (SELECT count(*) FROM (SELECT DISTINCT * FROM departments)),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM departments))
  UNION ALL SELECT 'treatments', (SELECT count(*) FROM treatments), (SELECT count(*) FROM t), (SELECT count(*) FROM treat_ok)
  UNION ALL SELECT 'doctors', (SELECT count(*) FROM doctors), (SELECT count(*) FROM doc), (SELECT count(*) FROM doc_ok)
  UNION ALL SELECT 'patients', (SELECT count(*) FROM patients), (SELECT count(*) FROM pa), (SELECT count(*) FROM pat_ok)
  UNION ALL SELECT 'appointments', (SELECT count(*) FROM appointments), (SELECT count(*) FROM ap), (SELECT count(*) FROM app_ok)
  UNION ALL SELECT 'patient_treatments', (SELECT count(*) FROM patient_treatments), (SELECT count(*) FROM l),
                   (SELECT count(*) FROM line_ok)
  UNION ALL SELECT 'billing', (SELECT count(*) FROM billing), (SELECT count(*) FROM b),
                   (SELECT count(*) FROM b WHERE bill_id NOT IN (SELECT bill_id FROM bill_r0 UNION SELECT bill_id FROM bill_u))
)
SELECT table_name, input_rows, accepted_rows, distinct_rows - accepted_rows AS rejected_rows FROM counts
"""
