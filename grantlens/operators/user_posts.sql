-- Each user's posts: customers as users, orders as posts.
SELECT c.c_name AS username, o.o_orderpriority AS title, o.o_orderdate::TIMESTAMP AS created_at
FROM customer c JOIN orders o ON o.o_custkey = c.c_custkey
