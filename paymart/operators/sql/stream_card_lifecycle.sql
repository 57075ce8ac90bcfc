-- needs: fct_payment_lifecycle
SELECT * FROM fct_payment_lifecycle
