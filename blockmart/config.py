"""Well-known addresses, event signatures and default thresholds.

Every operator takes a :class:`ChainConfig`; the default instance describes the
sample market the bundled tables were landed from, and :data:`MAINNET` holds the
Ethereum mainnet contracts the same jobs run against in production.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The all-zero address: sender of mints, recipient of burns, and the "native currency" marker.
ZERO_ADDRESS = "0x0000000000000000000000000000000000000000"

# keccak-256 topic 0 of the events the decoders read.
TRANSFER_TOPIC = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"
TRANSFER_SINGLE_TOPIC = "0xc3d58168c5ae7397731d063d5bbf3d657854427343f4c083240f7aacaa2d0f62"
PUNK_BOUGHT_TOPIC = "0x58e5d5a525e3b40bc15abaa38b5882678db1ee68befd2f60bafe3a7fd06db9e3"
PUNK_BID_ENTERED_TOPIC = "0x5b859394fabae0c1ba88baffe67e751ab5248d2e879028b8c8d6897b0519f56a"
PUNK_ASSIGN_TOPIC = "0x8a0e37b73a0d9c82e205d4d1a3ff3d0b57ce5f4d7bccf6bac03336dc101cb7ba"

# First four bytes of the order-match call data, which decide how the sold item is encoded.
SELECTOR_ERC721_SAFE = "fb16a595"
SELECTOR_ERC1155_SAFE = "96809f90"
SELECTOR_TRANSFER_FROM = "23b872dd"
SELECTOR_ERC1155_TRANSFER = "f242432a"
SELECTOR_BUNDLE = "68f0bcaa"

# Function selectors (first 4 bytes of keccak-256 of the signature) whose presence in deployed
# bytecode marks a token interface: ERC-20 totalSupply, balanceOf, transfer, transferFrom,
# approve, allowance; ERC-721 balanceOf, ownerOf, safeTransferFrom(address,address,uint256),
# transferFrom, approve, setApprovalForAll, getApproved, isApprovedForAll; ERC-1155
# safeTransferFrom(address,address,uint256,uint256,bytes), safeBatchTransferFrom, balanceOf(address,uint256),
# balanceOfBatch, setApprovalForAll, isApprovedForAll.
ERC20_SELECTORS = ("18160ddd", "70a08231", "a9059cbb", "23b872dd", "095ea7b3", "dd62ed3e")
ERC721_SELECTORS = ("70a08231", "6352211e", "42842e0e", "23b872dd", "095ea7b3", "a22cb465", "081812fc", "e985e9c5")
ERC1155_SELECTORS = ("f242432a", "2eb2c2d6", "00fdd58e", "4e1273f4", "a22cb465", "e985e9c5")

# The thirteen LAND trait columns that rarity and trait statistics unpivot.
LAND_TRAIT_COLUMNS = (
    "category",
    "artifact",
    "sediment",
    "environment",
    "eastern",
    "southern",
    "western",
    "northern",
    "koda_core",
    "koda_head",
    "koda_eyes",
    "koda_clothing",
    "koda_weapon",
)

WEI_PER_ETH = 10**18


@dataclass(frozen=True)
class ChainConfig:
    """Addresses that give meaning to raw chain rows (all lower case)."""

    weth: str = "0xe20c6ece8e50c9c4e0974b19889afc3fdd4ed1f9"
    fee_wallet: str = "0x4c949310c0ade1457c4c54519a3b5caec2b95727"
    punk_market: str = "0xdc3081e5a0bb7ef2e1c1397627396987f12b1ae2"
    land_collection: str = "0x30073ce561aa067712a037970a7378f6cbbe539b"
    exchanges: tuple[str, ...] = field(
        default=(
            "0xc3413fa1a02713580936a565b324f50f98b1617e",
            "0xff0f8f88851dbb351a581f8d3fe46330f15c8b1e",
        )
    )
    zero: str = ZERO_ADDRESS


DEFAULT = ChainConfig()

# Ethereum mainnet: WETH, the exchange fee wallet, the punk market and the Otherdeed (LAND) collection.
MAINNET = ChainConfig(
    weth="0xc02aaa39b223fe8d0a0e5c4f27ead9083c756cc2",
    fee_wallet="0x5b3256965e7c3cf26e11fcaf296dfc8807c01073",
    punk_market="0xb47e3cd837ddf8e4c57f05d70ab865de6e193bbb",
    land_collection="0x34d85c9cdeb23fa97cb08333b511ac86e1c4e258",
    exchanges=(
        "0x7be8076f4ea4a4ad08075c2508e481d6c946d12b",
        "0x7f268357a8c2552623316e2562d90e642bb538e5",
    ),
)
