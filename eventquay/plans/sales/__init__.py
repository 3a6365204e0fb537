"""Reports on revenue, products, carts and campaigns."""
